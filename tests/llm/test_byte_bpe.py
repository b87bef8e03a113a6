import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedscope.llm import arrays, byte_bpe, jobs
from feedscope.llm.arrays import RaggedArray
from feedscope.llm.pretokenize import PreTokenizer, Symbol, build_character_classes
from feedscope.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return resolve_tokenizer_path(jobs.BYTE_RANKS)


@pytest.fixture(scope="module")
def library(ranks_file) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pre_tokenizer() -> PreTokenizer:
    return PreTokenizer(build_character_classes())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("'' \n\u00a0strevmldXé7.\x1c\U0001f600", max_size=14), max_size=5)
)
def test_pre_tokenizer_matches_split_regex(pre_tokenizer, texts):
    utf8 = RaggedArray.of_binary(pa.array(texts, pa.string()))
    slices = RaggedArray(
        utf8.values, np.append(pre_tokenizer.slice_starts(utf8), len(utf8.values))
    ).to_binary()
    assert slices.to_pylist() == [
        match.encode() for text in texts for match in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    "symbol, pattern",
    [("LETTER", r"\p{L}"), ("NUMBER", r"\p{N}"), ("WHITE_SPACE", r"\s")],
)
def test_character_classes_match_tiktoken_for_all_code_points(symbol, pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = RaggedArray.of_binary(arrays.all_characters()).values.tobytes().decode()
    expected = list(map(ord, bytes(matcher.encode_ordinary(all_chars)).decode()))
    assert (
        np.flatnonzero(build_character_classes() == Symbol[symbol]).tolist() == expected
    )


def test_blockwise_encoding_of_long_texts_matches_tiktoken(
    ranks_file, library, monkeypatch
):
    monkeypatch.setattr(arrays, "BLOCK_BYTES", 97)
    texts = [" ".join(EDGE_CASE_TEXTS[1:]) * 3, "", prose(2000, "long"), "z" * 50_000]
    ids = byte_bpe.Encoder(
        Path(ranks_file).read_bytes(), build_character_classes()
    ).encode(RaggedArray.of_binary(pa.array(texts)))
    assert [ids[i].tolist() for i in range(len(texts))] == list(
        map(library.encode_ordinary, texts)
    )


def test_job_matches_tiktoken_and_round_trips(spark, corpus_dir, corpus, library):
    def build_expected_row(text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = {
        row[0]: row[1:] for row in jobs.byte_bpe_round_trip(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: build_expected_row(text) for doc_id, text in corpus.items()
    }


def test_offsets_locate_tokens_and_support_span_decoding(spark, ranks_file):
    docs = documents(spark, [(None, "Hello big world")] * 2 + [(1, None)]).withColumn(
        "IDS", lit("clash")
    )
    decoded = byte_bpe.decode(
        byte_bpe.encode(docs, ranks_file), ranks_file, span=(lit(5), lit(None))
    )
    assert decoded.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "ids",
        "offsets",
        "decoded",
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.offsets, "<u4").tolist(), row.decoded)
        for row in decoded.collect()
    ]
    assert actual == [(None, [0, 5, 9], b" big world")] * 2 + [(1, [], b"")]
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), ranks_file), ranks_file
        ).count()
        == 0
    )
