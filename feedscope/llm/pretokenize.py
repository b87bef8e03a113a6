r"""Pre-tokenization for byte-level BPE, without a regular expression engine.

BPE merges only within pre-tokens, which are the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class. Encoding the pattern's lookahead in that class reduces
it to an eight-state automaton. Each character is then a state transition function, and because composition is
associative, a vectorized prefix scan yields the state before every character.
"""

from enum import IntEnum

import numpy as np
import pyarrow.compute as pc

from feedscope.llm.arrays import RaggedArray, all_characters, decode_code_points


class Symbol(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    WHITE_SPACE = 3
    LAST_BLANK = 4  # U+0020 before a non-whitespace character
    LAST_WHITE_SPACE = 5  # any other whitespace before a non-whitespace character
    SHORT_APOSTROPHE = 6  # before s, t, m or d
    LONG_APOSTROPHE = 7  # before re, ve or ll


class State(IntEnum):
    CLOSED = 0
    IN_LETTERS = 1
    IN_NUMBERS = 2
    IN_OTHERS = 3
    IN_WHITE_SPACE = 4
    AFTER_BLANK = 5
    ONE_LETTER_TO_GO = 6
    TWO_LETTERS_TO_GO = 7


_CONTRACTIONS = {
    Symbol.SHORT_APOSTROPHE: ("s", "t", "m", "d"),
    Symbol.LONG_APOSTROPHE: ("re", "ve", "ll"),
}

_START_STATE_BY_SYMBOL = {
    Symbol.LETTER: State.IN_LETTERS,
    Symbol.NUMBER: State.IN_NUMBERS,
    Symbol.OTHER: State.IN_OTHERS,
    Symbol.WHITE_SPACE: State.IN_WHITE_SPACE,
    Symbol.LAST_BLANK: State.AFTER_BLANK,
    Symbol.LAST_WHITE_SPACE: State.CLOSED,
    Symbol.SHORT_APOSTROPHE: State.ONE_LETTER_TO_GO,
    Symbol.LONG_APOSTROPHE: State.TWO_LETTERS_TO_GO,
}


def build_character_classes() -> np.ndarray:
    """Map every code point to its context-independent `Symbol`, using Arrow's Unicode tables."""
    characters = all_characters()
    classes = np.full(len(characters), Symbol.OTHER, np.uint8)
    predicates = {
        Symbol.LETTER: pc.utf8_is_alpha,
        Symbol.NUMBER: pc.utf8_is_numeric,
        Symbol.WHITE_SPACE: pc.utf8_is_space,
    }
    for symbol, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = symbol
    # Arrow treats the four information separators as whitespace; the Unicode White_Space property does not.
    classes[0x1C:0x20] = Symbol.OTHER
    return classes


class PreTokenizer:
    """Table-driven pre-tokenizer automaton. Transition functions have integer ids, so composition is one lookup."""

    def __init__(self, classes: np.ndarray):
        self._classes = classes
        transitions = [
            tuple(_transition(state, symbol)[0] for state in State) for symbol in Symbol
        ]
        restarts = [
            (transition[State.CLOSED],) * len(State) for transition in transitions
        ]
        functions = list(dict.fromkeys(transitions + restarts))
        for function in functions:
            functions.extend(
                {
                    _compose_transitions(function, transition)
                    for transition in transitions + restarts
                }
                - set(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._moves = np.array(
            [function_ids[transition] for transition in transitions], np.uint16
        )
        self._restarts = np.array(
            [function_ids[restart] for restart in restarts], np.uint16
        )
        self._final_state = np.array(
            [function[State.CLOSED] for function in functions], np.uint8
        )
        self._opens = np.array(
            [_transition(state, symbol)[1] for state in State for symbol in Symbol]
        )
        table = np.array(functions, np.int32)
        radix_powers = len(State) ** np.arange(len(State), dtype=np.int32)
        order = np.argsort(table @ radix_powers)
        self._composed = order[
            np.searchsorted(
                table[order] @ radix_powers, (table[:, table] @ radix_powers).T
            )
        ].astype(np.uint16)

    def slice_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the byte offsets in `texts.values` at which pre-tokens start."""
        code_points, byte_offsets = decode_code_points(texts)
        symbols = self._symbols(code_points)
        text_starts = code_points.offsets[:-1][code_points.lengths > 0]
        function_ids = self._moves[symbols]
        function_ids[text_starts] = self._restarts[symbols[text_starts]]
        previous_states = np.roll(self._final_state[self._scan(function_ids)], 1)
        previous_states[text_starts] = State.CLOSED
        return byte_offsets[self._opens[previous_states * len(Symbol) + symbols]]

    def _symbols(self, code_points: RaggedArray) -> np.ndarray:
        values = code_points.values
        symbols = self._classes[code_points.values]
        has_next = np.ones(len(values), bool)
        has_next[code_points.offsets[1:][code_points.lengths > 0] - 1] = False
        is_space = symbols == np.uint8(Symbol.WHITE_SPACE)
        last_spaces = np.flatnonzero(is_space & ~np.roll(is_space, -1) & has_next)
        symbols[last_spaces] = np.where(
            values[last_spaces] == ord(" "), Symbol.LAST_BLANK, Symbol.LAST_WHITE_SPACE
        )
        apostrophes = np.flatnonzero(values == ord("'"))
        for symbol, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                matches = apostrophes
                for offset, letter in enumerate(suffix):
                    matches = matches[has_next[matches + offset]]
                    matches = matches[values[matches + offset + 1] == ord(letter)]
                symbols[matches] = symbol
        return symbols

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under function composition, in linear work and logarithmic depth."""
        if len(function_ids) < 2:
            return function_ids
        scanned = function_ids.copy()
        scanned[1::2] = self._scan(
            self._compose(function_ids[:-1:2], function_ids[1::2])
        )
        scanned[2::2] = self._compose(scanned[1:-1:2], function_ids[2::2])
        return scanned

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * np.intp(len(self._composed)) + second)


def _transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if state is State.TWO_LETTERS_TO_GO:
        return State.ONE_LETTER_TO_GO, False
    if state is State.ONE_LETTER_TO_GO:
        return State.CLOSED, False
    # An apostrophe that can extend the current pre-token is consumed before the pattern tries a contraction.
    run_state = _START_STATE_BY_SYMBOL[
        Symbol.OTHER if symbol in _CONTRACTIONS else symbol
    ]
    if run_state in (State.IN_LETTERS, State.IN_NUMBERS, State.IN_OTHERS) and state in (
        run_state,
        State.AFTER_BLANK,
    ):
        return run_state, False
    return _START_STATE_BY_SYMBOL[symbol], not (
        state is run_state is State.IN_WHITE_SPACE
    )


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)
