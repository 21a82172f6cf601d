r"""Regex-free pre-tokenizer that splits texts into the pieces byte-level BPE encodes separately.

The pieces are the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which encodes the limited lookahead the pattern
needs. Each class defines a transition function of a small finite automaton. Function composition
is associative, so one vectorized prefix scan computes the state after every code point.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierflow.llm.batches import get_bytes_and_offsets

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Suffixes that can follow the apostrophe in an English contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A code point's class is also the next state when it starts a piece. The last whitespace before
# other text is LEADING_BLANK if it is U+0020; otherwise it forms its own piece and is DONE.
# An apostrophe that may start a contraction is ONE_MORE or TWO_MORE, depending on suffix length.
DONE, ONE_MORE, TWO_MORE, LETTER, DIGIT, OTHER, SPACE, LEADING_BLANK = _CLASSES = range(
    8
)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state in (ONE_MORE, TWO_MORE) and char_class == LETTER:
        return state - 1, False
    if state in (OTHER, LEADING_BLANK) and char_class in (OTHER, ONE_MORE, TWO_MORE):
        return OTHER, False
    if char_class in (LETTER, DIGIT):
        return char_class, state not in (char_class, LEADING_BLANK)
    return char_class, not state == char_class == SPACE


class PreTokenizer:
    """Pre-tokenizer with precomputed automaton tables. Create it once and reuse it across batches."""

    def __init__(self) -> None:
        self._classes = _build_char_class_table()
        transitions = np.array(
            [
                [_transition(state, char_class) for state in _CLASSES]
                for char_class in _CLASSES
            ]
        )
        self._opens = transitions[..., 1].astype(bool)
        # Functions 0 to 7 are the class transitions; 8 to 15 are their start-of-text variants,
        # which reset the state. The remaining entries are all their compositions.
        functions = [tuple(row) for row in transitions[..., 0].tolist()]
        functions += [(row[DONE],) * len(_CLASSES) for row in functions]
        for first in functions:
            for second in functions[: 2 * len(_CLASSES)]:
                if (
                    composed := tuple(second[state] for state in first)
                ) not in functions:
                    functions.append(composed)
        function_ids = {function: index for index, function in enumerate(functions)}
        self._composed = np.array(
            [
                [function_ids[tuple(second[s] for s in first)] for second in functions]
                for first in functions
            ],
            np.uint8,
        )
        self._state_after = np.array(
            [function[DONE] for function in functions], np.uint8
        )

    def split(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pieces, returned as zero-copy slices of its UTF-8 buffer."""
        data, text_offsets = get_bytes_and_offsets(texts)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        starts_text = np.zeros(len(code_points) + 1, bool)
        starts_text[np.searchsorted(byte_offsets, text_offsets)] = True

        char_classes = self._classify(code_points, ends_text=starts_text[1:])
        function_ids = char_classes + starts_text[:-1] * np.uint8(len(_CLASSES))
        state_before = np.roll(self._state_after[self._scan(function_ids)], 1)
        starts_piece = self._opens[char_classes, state_before] | starts_text[:-1]

        offsets = np.append(byte_offsets[starts_piece], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), pieces
        )

    def _classify(self, code_points: np.ndarray, ends_text: np.ndarray) -> np.ndarray:
        char_classes = self._classes[code_points]
        last_space = np.flatnonzero(
            (char_classes == SPACE) & (np.roll(char_classes, -1) != SPACE) & ~ends_text
        )
        char_classes[last_space] = np.where(
            code_points[last_space] == ord(" "), LEADING_BLANK, DONE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for letter in suffix:
                positions = positions[~ends_text[positions]] + 1
                positions = positions[code_points[positions] == ord(letter)]
            char_classes[positions - len(suffix)] = (
                ONE_MORE if len(suffix) == 1 else TWO_MORE
            )
        return char_classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan adjacent pairs, then fill in the even indices."""
        prefixes = function_ids.copy()
        if len(function_ids) > 1:
            prefixes[1::2] = self._scan(
                self._composed[function_ids[:-1:2], function_ids[1::2]]
            )
            prefixes[2::2] = self._composed[prefixes[1:-1:2], function_ids[2::2]]
        return prefixes


def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le")))
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = DIGIT
    classes[list(WHITE_SPACE)] = SPACE
    return classes
