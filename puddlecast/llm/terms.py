"""Terms of whole text columns as dictionary codes, taken from Arrow buffers.

A term is a run of bytes that a mask does not set apart; A-Z are lower-cased.
Equal terms are found by their text, not by a hash, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from .words import LOWER, SLICE_BYTES, text_slices, word_spans


def bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    """A mask of all byte values but those in these ranges (ends included)."""
    apart = np.ones(256, bool)
    for low, high in ranges:
        apart[low:high + 1] = False
    return apart


# Letters, and letters with digits; bytes from 0x80 on belong to letters beyond ASCII.
BETWEEN_LETTERS = bytes_outside((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
BETWEEN_LETTERS_AND_DIGITS = bytes_outside((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Terms(NamedTuple):
    """The terms of some texts in order: each one's row in the column, its code, and the text of each code."""

    row: np.ndarray
    code: np.ndarray
    names: pa.Array


def term_slices(column: pa.Array, apart: np.ndarray, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, Terms]]:
    """Yield (first row, end row, terms) for slices of a text column; a null counts as an empty text."""
    for first, last, offsets, data in text_slices(column, slice_bytes):
        starts, ends, begins = word_spans(offsets, data, apart)
        solid = LOWER[data[~apart[data]]]
        places = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(solid)])
        coded = found.dictionary_encode()
        rows = np.repeat(np.arange(first, last), np.diff(begins))
        yield first, last, Terms(rows, np.asarray(coded.indices, np.int64), coded.dictionary)
