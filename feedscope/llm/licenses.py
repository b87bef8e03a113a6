"""License detection by template matching.

Templates follow the SPDX license list format: required text with optional regions (`<<beginOptional>>` to
`<<endOptional>>`, which may nest) and replaceable regions (`<<var;...;match="...">>`). All templates are compiled
into a single word-level automaton. A vectorized prefilter finds the positions that match a template's first two
words, and the automaton runs only from those positions.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedscope.llm.arrays import (
    ASCII_LOWER,
    RaggedArray,
    split_words,
    iter_text_blocks,
    translate,
)
from feedscope.llm.license_templates import NOTICES, PHRASES, Template
from feedscope.llm.tasks import Columns, Shared, sanitize_utf8, with_computed_columns

_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TAG = re.compile(r"<<(beginOptional|endOptional|var)(.*?)>>", re.DOTALL)
_ALTERNATIVES = re.compile(r';match="([\w |-]+)"')

_START_STATE = 0
_UNKNOWN_WORD = 0
_ANY_WORD = -1

_MATCHES_TYPE = "array<struct<template: string, label: string, first_word: long, n_words: long, score: double>>"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    *,
    text_column: str = "text",
    replaceable_words: int = 24,
) -> DataFrame:
    """Scan the full text against all templates, adding `n_words` and `matches` (ordered by `first_word`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so whitespace and
    punctuation are ignored. Required words must match exactly. A replaceable region matches one of the alternatives
    in its `match` attribute or, if none are listed, up to `replaceable_words` arbitrary words. A match's `score` is
    the fraction of its words matched literally. Matches may overlap. Rows are scanned independently, and null text
    is treated as empty. Existing columns with the output names are overwritten.
    """
    automaton = TemplateAutomaton(templates, replaceable_words)
    automaton_bc = Shared(docs_df.sparkSession, lambda: automaton)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        word_ids = automaton_bc.get().number_words(RaggedArray.of_binary(batch["text"]))
        return {
            "n_words": word_ids.lengths,
            "matches": automaton_bc.get().matches(word_ids),
        }

    return with_computed_columns(
        docs_df,
        scan_batch,
        f"n_words long, matches {_MATCHES_TYPE}",
        text=sanitize_utf8(text_column),
    )


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per word of each template."""

    def __init__(self, templates: Sequence[Template], replaceable_words: int):
        self._numbers: dict[bytes, int] = {b"": _UNKNOWN_WORD}
        self._moves: list[dict[int, list[int]]] = [{}]
        self._accepts: dict[int, Template] = {}
        for template in templates:
            self._accepts |= dict.fromkeys(
                self._compile(template, replaceable_words), template
            )
        self._vocabulary = pa.array(self._numbers, pa.large_binary())
        self._opens, self._opens_alone = np.zeros((2, len(self._numbers)), bool)
        start_bigrams = set()
        for word_id, states in self._moves[_START_STATE].items():
            next_ids = {next_id for state in states for next_id in self._moves[state]}
            self._opens[word_id] = True
            self._opens_alone[word_id] = _ANY_WORD in next_ids or any(
                state in self._accepts for state in states
            )
            start_bigrams |= {
                word_id * len(self._numbers) + next_id
                for next_id in next_ids - {_ANY_WORD}
            }
        self._opening_pairs = np.array(sorted(start_bigrams), np.int64)

    def number_words(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as word ids from the template vocabulary."""

        def encode_block(block: RaggedArray) -> RaggedArray:
            words, offsets = split_words(
                block.holding(translate(block.values, ASCII_LOWER)), _WORD_BYTES
            )
            return RaggedArray(
                pc.index_in(words, self._vocabulary)
                .fill_null(_UNKNOWN_WORD)
                .to_numpy(),
                offsets,
            )

        return RaggedArray.of_blocks(map(encode_block, iter_text_blocks(texts)))

    def matches(self, word_ids: RaggedArray) -> list[list[tuple]]:
        """Return the matches in each row, keeping only the longest per template and end position."""
        starts = np.flatnonzero(self._opens[word_ids.values])
        first = word_ids.values[starts].astype(np.int64)
        second = word_ids.values.take(starts + 1, mode="clip")
        starts = starts[
            self._opens_alone[first]
            | np.isin(first * len(self._numbers) + second, self._opening_pairs)
        ]
        rows = np.searchsorted(word_ids.offsets, starts, "right") - 1
        matches_by_row = [{} for _ in range(len(word_ids))]
        for row, start in zip(
            rows.tolist(), (starts - word_ids.offsets[rows]).tolist()
        ):
            for template, (length, num_wildcards) in dict(
                self._run(word_ids[row][start:])
            ).items():
                match = (
                    template.name,
                    template.label,
                    start,
                    length,
                    1 - num_wildcards / length,
                )
                matches_by_row[row].setdefault((template.name, start + length), match)
        return [list(matches.values()) for matches in matches_by_row]

    def _run(self, word_ids: np.ndarray) -> Iterator[tuple[Template, tuple[int, int]]]:
        """Yield `(template, (match length, wildcard count))` for each template match on a prefix of `word_ids`."""
        costs = {_START_STATE: 0}
        for length, word_id in enumerate(map(int, word_ids), start=1):
            next_costs = {}
            for state, num_wildcards in costs.items():
                for symbol, cost in (
                    (word_id, num_wildcards),
                    (_ANY_WORD, num_wildcards + 1),
                ):
                    for target in self._moves[state].get(symbol, ()):
                        next_costs[target] = min(cost, next_costs.get(target, cost))
            if not next_costs:
                return
            costs = next_costs
            yield from (
                (self._accepts[state], (length, next_costs[state]))
                for state in next_costs
                if state in self._accepts
            )

    def _compile(self, template: Template, replaceable_words: int) -> set[int]:
        """Add a template to the automaton and return its accepting states."""
        end_states, optional_stack, wildcard_states = {_START_STATE}, [], set()
        literal, *segments = _TAG.split(template.markup)
        end_states = self._append(end_states, literal)
        for tag, attributes, literal in zip(
            segments[::3], segments[1::3], segments[2::3]
        ):
            if tag == "beginOptional":
                optional_stack.append(end_states)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError(
                        f"template {template.name} ends an optional region that it never began"
                    )
                end_states = end_states | optional_stack.pop()
            elif alternatives := _ALTERNATIVES.search(attributes):
                end_states = set().union(
                    *(
                        self._append(end_states, option)
                        for option in alternatives[1].split("|")
                    )
                )
            else:
                # A match cannot start or end with a wildcard.
                sources = end_states - {_START_STATE}
                for _ in range(replaceable_words if sources else 0):
                    sources = {self._add_state(sources, _ANY_WORD)}
                    end_states, wildcard_states = (
                        end_states | sources,
                        wildcard_states | sources,
                    )
            end_states = self._append(end_states, literal)
        if optional_stack or _START_STATE in end_states:
            raise ValueError(
                f"template {template.name} has an unclosed optional region or no mandatory word"
            )
        return end_states - wildcard_states

    def _append(self, end_states: set[int], literal: str) -> set[int]:
        for word in _WORD.findall(literal.encode().lower()):
            end_states = {
                self._add_state(
                    end_states, self._numbers.setdefault(word, len(self._numbers))
                )
            }
        return end_states

    def _add_state(self, sources: set[int], symbol: int) -> int:
        self._moves.append({})
        for source in sources:
            self._moves[source].setdefault(symbol, []).append(len(self._moves) - 1)
        return len(self._moves) - 1
