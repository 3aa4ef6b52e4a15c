r"""Splits texts into pre-tokens for byte-level BPE, without a regex engine.

The pre-tokens are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the lookahead the pattern needs.
Each class defines a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan computes the state at every code point of a batch in a few
array operations.
"""

import sys
import unicodedata
from enum import IntEnum

import numpy as np

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Letters and numbers added in Unicode 16, which Python does not support before 3.14.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B-1138B 1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA
    16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0
"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class CharClass(IntEnum):
    """Character class of a code point."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    SPACE_BEFORE_TEXT = 4
    BLANK_BEFORE_TEXT = 5
    APOSTROPHE_BEFORE_ONE = 6
    APOSTROPHE_BEFORE_TWO = 7


class ScannerState(IntEnum):
    """Automaton state, named for the characters that can extend the current pre-token."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    ANY_RUN = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


def _transition(
    state: ScannerState, char_class: CharClass
) -> tuple[ScannerState, bool]:
    """Return the next state and whether the code point starts a new pre-token."""
    if char_class == CharClass.LETTER and state in (
        ScannerState.ONE_LETTER,
        ScannerState.TWO_LETTERS,
    ):
        return (
            ScannerState.NOTHING
            if state == ScannerState.ONE_LETTER
            else ScannerState.ONE_LETTER
        ), False
    if char_class in (CharClass.APOSTROPHE_BEFORE_ONE, CharClass.APOSTROPHE_BEFORE_TWO):
        if state in (ScannerState.OTHERS, ScannerState.ANY_RUN):
            return ScannerState.OTHERS, False
        return (
            ScannerState.ONE_LETTER
            if char_class == CharClass.APOSTROPHE_BEFORE_ONE
            else ScannerState.TWO_LETTERS
        ), True
    if char_class in (CharClass.SPACE_BEFORE_TEXT, CharClass.BLANK_BEFORE_TEXT):
        return (
            ScannerState.ANY_RUN
            if char_class == CharClass.SPACE_BEFORE_TEXT
            else ScannerState.NOTHING
        ), True
    if char_class == CharClass.BLANK:
        return ScannerState.BLANKS, state != ScannerState.BLANKS
    next_state = {
        CharClass.OTHER: ScannerState.OTHERS,
        CharClass.LETTER: ScannerState.LETTERS,
        CharClass.NUMBER: ScannerState.NUMBERS,
    }[char_class]
    return next_state, state not in (next_state, ScannerState.ANY_RUN)


def _build_char_class_table() -> np.ndarray:
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    categories = np.frombuffer(categories.encode(), np.uint8)
    char_classes = np.full(len(categories), CharClass.OTHER, np.uint8)
    char_classes[categories == ord("L")] = CharClass.LETTER
    char_classes[categories == ord("N")] = CharClass.NUMBER
    for char_class, hex_ranges in (
        (CharClass.LETTER, _NEW_LETTERS),
        (CharClass.NUMBER, _NEW_NUMBERS),
    ):
        for first, last in (hex_range.split("-") for hex_range in hex_ranges.split()):
            char_classes[int(first, 16) : int(last, 16) + 1] = char_class
    char_classes[_WHITE_SPACE] = CharClass.BLANK
    return char_classes


def _lookup_bytes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return ``table[keys]`` for byte arrays, avoiding NumPy's upcast of the indices to 64 bits."""
    return np.frombuffer(
        bytearray(keys).translate(table.tobytes().ljust(256, b"\0")), table.dtype
    )


class Pretokenizer:
    """Vectorised pre-tokenizer whose lookup tables are built once and serialised with the tasks."""

    def __init__(self):
        self._kinds = _build_char_class_table()
        # Assign ids to the transition functions: first each state's constant function, then each
        # class's function, then their compositions. There are few enough to pack two ids in a byte.
        functions = [(int(state),) * len(ScannerState) for state in ScannerState]
        transitions = [
            tuple(int(_transition(state, char_class)[0]) for state in ScannerState)
            for char_class in CharClass
        ]
        functions += [
            transition
            for transition in dict.fromkeys(transitions)
            if transition not in functions
        ]
        for function in functions:
            composed = (
                tuple(transition[state] for state in function)
                for transition in transitions
            )
            functions += [
                candidate
                for candidate in dict.fromkeys(composed)
                if candidate not in functions
            ]
        self._function_of = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self._composed = np.zeros((len(functions), len(functions)), np.uint8)
        for i, first in enumerate(functions):
            for j, second in enumerate(functions):
                self._composed[i, j] = functions.index(
                    tuple(second[state] for state in first)
                )
        self._begins = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in ScannerState
            ]
        )

    def piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-token boundaries in concatenated, valid UTF-8 texts."""
        is_text_start = np.zeros(len(data) + 3, bool)
        is_text_start[text_offsets] = True
        is_lead_byte = (data & 0xC0) != 0x80
        char_classes = self._classify(data, is_text_start)[is_lead_byte]
        text_starts = np.flatnonzero(is_text_start[: len(data)][is_lead_byte])

        prev_states = np.roll(self._states(char_classes, text_starts), 1)
        prev_states[text_starts] = ScannerState.NOTHING
        is_boundary = np.append(is_lead_byte, True)
        is_boundary[:-1][is_lead_byte] = _lookup_bytes(
            self._begins, prev_states * len(CharClass) + char_classes
        )
        return np.flatnonzero(is_boundary)

    def _states(self, char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each code point, scanning until every function is constant."""
        function_ids = _lookup_bytes(self._function_of, char_classes)
        function_ids[text_starts] = self._composed[
            ScannerState.NOTHING, function_ids[text_starts]
        ]
        stride = 1
        while function_ids.max(initial=0) >= len(ScannerState):
            pairs = function_ids[:-stride] * len(self._composed) + function_ids[stride:]
            function_ids[stride:] = _lookup_bytes(self._composed, pairs)
            stride *= 2
        return function_ids

    def _classify(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return the class of the code point at each byte; values at continuation bytes are arbitrary."""
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        char_classes = _lookup_bytes(self._kinds[:0x80], padded)
        widths = np.ones(len(data), np.uint8)

        multibyte_starts = np.flatnonzero(data >= 0xC0)
        multibyte_widths = (
            2
            + (data[multibyte_starts] >= 0xE0).astype(np.int64)
            + (data[multibyte_starts] >= 0xF0)
        )
        code_points = data[multibyte_starts] & (0x7F >> multibyte_widths)
        for offset in (1, 2, 3):
            code_points = np.where(
                multibyte_widths > offset,
                code_points << 6 | padded[multibyte_starts + offset] & 0x3F,
                code_points,
            )
        char_classes[multibyte_starts], widths[multibyte_starts] = (
            self._kinds[code_points],
            multibyte_widths,
        )

        blanks = np.flatnonzero(char_classes == np.uint8(CharClass.BLANK))
        next_starts = blanks + widths[blanks]
        last_blanks = blanks[
            (char_classes[next_starts] != np.uint8(CharClass.BLANK))
            & ~is_text_start[next_starts]
        ]
        char_classes[last_blanks] = np.where(
            data[last_blanks] == 0x20,
            CharClass.SPACE_BEFORE_TEXT,
            CharClass.BLANK_BEFORE_TEXT,
        )

        apostrophes = np.flatnonzero(data == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + lookahead] == letter)
                    & ~is_text_start[matches + lookahead]
                ]
            char_classes[matches] = (
                CharClass.APOSTROPHE_BEFORE_TWO
                if suffix[1:]
                else CharClass.APOSTROPHE_BEFORE_ONE
            )
        return char_classes[: len(data)]
