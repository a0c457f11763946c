r"""Pretokenisation for byte-level BPE: split texts into pieces without a regex engine.

The pieces are the matches of :data:`SPLIT_PATTERN`. Each code point is mapped to a symbol that
encodes the pattern's lookahead, and a small finite automaton consumes the symbols. Each symbol
defines a state transition function. Function composition is associative, so a prefix scan computes
the state at every position in a few vectorised passes.
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.arrays import binaries, get_binary_buffers
from billwright.llm.words import TokenizedTexts, build_code_point_table, to_code_points

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _Symbol(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LEADING_SPACE = 4  # a space followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_CONTRACTION = 6  # the apostrophe of 's
    LONG_CONTRACTION = 7  # the apostrophe of 'll


class _State(IntEnum):
    IN_OTHERS = _Symbol.OTHER
    IN_LETTERS = _Symbol.LETTER
    IN_NUMBERS = _Symbol.NUMBER
    IN_BLANKS = _Symbol.BLANK
    AFTER_SPACE = _Symbol.LEADING_SPACE
    BETWEEN_PIECES = _Symbol.LAST_BLANK
    ONE_LETTER_DUE = _Symbol.SHORT_CONTRACTION
    TWO_LETTERS_DUE = _Symbol.LONG_CONTRACTION


def _transition(state: _State, symbol: _Symbol) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if symbol is _Symbol.LETTER and state is _State.TWO_LETTERS_DUE:
        return _State.ONE_LETTER_DUE, False
    if symbol is _Symbol.LETTER and state is _State.ONE_LETTER_DUE:
        return _State.BETWEEN_PIECES, False
    if symbol >= _Symbol.SHORT_CONTRACTION and state in (
        _State.IN_OTHERS,
        _State.AFTER_SPACE,
    ):
        return _State.IN_OTHERS, False
    continues_piece = state is _State.AFTER_SPACE or state == symbol <= _Symbol.BLANK
    return _State(symbol), not continues_piece


class Pretokenizer:
    """Table-driven automaton that splits texts using a prefix scan."""

    def __init__(self) -> None:
        is_whitespace = build_code_point_table(pc.utf8_is_space)
        # Arrow treats the four information separators as whitespace, but Unicode does not.
        is_whitespace[0x1C:0x20] = False
        self._symbols = np.select(
            [
                build_code_point_table(pc.utf8_is_alpha),
                build_code_point_table(pc.utf8_is_numeric),
                is_whitespace,
            ],
            [_Symbol.LETTER, _Symbol.NUMBER, _Symbol.BLANK],
        ).astype(np.uint8)

        # The second half of the table handles the first symbol of a text, which resets the state.
        transitions = [
            [_transition(state, symbol) for state in _State] for symbol in _Symbol
        ]
        transitions += [
            [_transition(_State.BETWEEN_PIECES, symbol)] * len(_State)
            for symbol in _Symbol
        ]
        self._begins = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        )

        functions = [tuple(int(state) for state, _ in row) for row in transitions]
        for first in functions:
            composed = (
                tuple(step[state] for state in first)
                for step in functions[: len(transitions)]
            )
            functions += [
                function
                for function in dict.fromkeys(composed)
                if function not in functions
            ]
        function_ids = {function: i for i, function in enumerate(functions)}
        self._outcomes = np.array([function[0] for function in functions], np.uint8)
        self._composed = np.zeros((256, 256), np.uint8)
        self._composed[: len(functions), : len(functions)] = [
            [
                function_ids[tuple(second[state] for state in first)]
                for second in functions
            ]
            for first in functions
        ]

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split the texts into dictionary-encoded binary pieces."""
        code_points, offsets = to_code_points(texts)
        symbols = self._read(code_points, offsets)
        # Every prefix includes the start of a text, so its function ignores the initial state.
        states = np.roll(self._outcomes.take(self._scan(symbols)), 1)
        starts_piece = self._begins.take(symbols * np.uint8(len(_State)) + states)

        data, byte_offsets = get_binary_buffers(texts)
        is_boundary = data & 0xC0 != 0x80
        is_boundary[is_boundary.copy()] = starts_piece
        starts = np.flatnonzero(is_boundary)
        encoded = binaries(data, np.append(starts, len(data))).dictionary_encode()
        return TokenizedTexts(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            starts.searchsorted(byte_offsets),
        )

    def _read(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each code point to its symbol. Lookahead never crosses a text boundary."""
        symbols = self._symbols.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[offsets] = True

        is_whitespace = symbols == _Symbol.BLANK.value
        last_whitespace_idx = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        is_space = code_points[last_whitespace_idx] == ord(" ")
        symbols[last_whitespace_idx] = np.where(
            is_space, _Symbol.LEADING_SPACE, _Symbol.LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                positions = positions[~is_text_start[positions + lookahead]]
                positions = positions[code_points[positions + lookahead] == ord(letter)]
            symbols[positions] = (
                _Symbol.LONG_CONTRACTION if suffix[1:] else _Symbol.SHORT_CONTRACTION
            )
        symbols[is_text_start[:-1]] += len(_Symbol)
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose every prefix: combine pairs, scan them recursively, then fill even positions."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first.astype(np.uint16) << 8 | second)
