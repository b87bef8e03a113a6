"""Tokenizer loading and cached encoding, so that each distinct word is tokenized only once."""

import json
import os
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from feedscope.llm.arrays import (
    ASCII_LOWER,
    WHITE_SPACE,
    RaggedArray,
    prefix_sums,
    iter_text_blocks,
    mark_word_ends,
)
from feedscope.llm.tasks import Shared

# Token ids are serialised as binary values with this dtype, which training data loaders can memory-map.
TOKEN_ID_DTYPE = "<u4"

MAX_CACHED_SLICES = 690_000
MAX_CACHED_SLICE_BYTES = 48

_SLICES_PER_CALL = 256

# `tokenizers` settings under which no token spans a stable boundary or depends on the text across it.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class SliceCache:
    """A bounded cache of token ids keyed by byte slice. Calls `encode_fn` only on cache misses."""

    def __init__(self, encode_fn: Callable[[list[bytes]], list[list[int]]]):
        self._encode_new = encode_fn
        self._known: dict[bytes, bytes] = {}

    def encode(self, slices: RaggedArray) -> RaggedArray:
        """Return one row of token ids per slice."""
        encoded = slices.to_binary().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, distinct))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _SLICES_PER_CALL):
            batch_indices = cache_misses[start : start + _SLICES_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._encode_new([distinct[index] for index in batch_indices]),
            ):
                packed[index] = struct.pack(f"<{len(ids)}I", *ids)
                if len(distinct[index]) <= MAX_CACHED_SLICE_BYTES:
                    self._known[distinct[index]] = packed[index]
        if len(self._known) > MAX_CACHED_SLICES:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - MAX_CACHED_SLICES * 3 // 4):
                self._known.popitem()
        return RaggedArray.of_binary(
            pa.array(packed, pa.large_binary()).take(encoded.indices), TOKEN_ID_DTYPE
        )


class Tokenizer:
    """Encodes text with the `tokenizers` or `sentencepiece` library, without adding special tokens or truncating.

    A boundary is stable if encoding the text on each side separately and concatenating gives the same ids as
    encoding the whole text. This holds for ASCII whitespace after a word, and for a comma or full stop after an ASCII
    letter, provided the tokenizer normalizes character by character, splits on a known word pattern and has no added
    token spanning such a position: NFC composes nothing with these characters, and both patterns end a match there
    without lookbehind. For any other tokenizer, no boundary is considered stable and texts are encoded whole.
    """

    def __init__(self, content: bytes, suffix: str):
        if suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.splits_words = False
            self._cache = SliceCache(
                lambda texts: processor.encode(
                    [text.decode() for text in texts], num_threads=1
                )
            )
            return
        # The post-processor does not affect ids when no special tokens are added, but it may trim token offsets.
        config = json.loads(content) | dict.fromkeys(
            ["truncation", "padding", "post_processor"]
        )
        self._library = tokenizers.Tokenizer.from_str(json.dumps(config))
        self.splits_words = _splits_words(config)
        self._cache = SliceCache(
            self._encode_words if self.splits_words else self._encode_each
        )

    @classmethod
    def shared(cls, spark: SparkSession, path: str) -> Shared["Tokenizer"]:
        """Broadcast a `.json` or `.model` tokenizer file from the driver to the executors."""
        return Shared(spark, cls, Path(path).read_bytes(), Path(path).suffix)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return one row of token ids per text."""

        def encode_block(block: RaggedArray) -> RaggedArray:
            boundaries, ids = self.encode_with_offsets(block)
            return RaggedArray(
                ids.values, ids.offsets[np.searchsorted(boundaries, block.offsets)]
            )

        return RaggedArray.of_blocks(
            map(encode_block, iter_text_blocks(texts) if self.splits_words else [texts])
        )

    def encode_with_offsets(self, texts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return the byte offsets of text and stable boundaries, and the token ids between consecutive offsets."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self.splits_words:
            is_boundary[:-1] = _mark_stable_boundaries(texts.values)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries, self._cache.encode(RaggedArray(texts.values, boundaries))

    def _encode_each(self, texts: list[bytes]) -> list[list[int]]:
        # Avoid the library's batch API: it starts a thread pool, but a task has only one core.
        return [
            self._library.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]

    def _encode_words(self, slices: list[bytes]) -> list[list[int]]:
        """Encode slices. Most are whitespace plus a word, so they concatenate at stable boundaries into one call."""
        words = [
            text
            for text in map(bytes.decode, slices)
            if text[0] in " \n" and not text[-1].isspace()
        ]
        encoding = self._library.encode("".join(words), add_special_tokens=False)
        ids = encoding.ids
        token_ends = [end for _, end in encoding.offsets]
        splits = np.searchsorted(
            token_ends, prefix_sums([len(word) for word in words])[1:], "right"
        ).tolist()
        ids_by_word = {
            word.encode(): ids[start:end]
            for word, start, end in zip(words, [0, *splits], splits)
        }
        return [
            ids_by_word[text] if text in ids_by_word else self._encode_each([text])[0]
            for text in slices
        ]


def _mark_stable_boundaries(utf8: np.ndarray) -> np.ndarray:
    is_boundary = mark_word_ends(utf8)
    before_punctuation = np.flatnonzero((utf8[1:] == ord(",")) | (utf8[1:] == ord(".")))
    preceding_bytes = ASCII_LOWER[utf8[before_punctuation]]
    is_boundary[before_punctuation + 1] = (preceding_bytes >= ord("a")) & (
        preceding_bytes <= ord("z")
    )
    return is_boundary


def _splits_words(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config[section]
            else []
        )

    def matches_any(step: dict, supported: tuple[dict, ...]) -> bool:
        step = {"use_regex": True} | step
        return any(
            all(step.get(key) == value for key, value in spec.items())
            for spec in supported
        )

    def is_boundary_safe(token: dict) -> bool:
        utf8 = np.frombuffer(token["content"].encode(), np.uint8)
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (
            is_context_dependent
            or WHITE_SPACE[utf8].any()
            or np.isin(utf8, list(b",.")).any()
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_boundary_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
