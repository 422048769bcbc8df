"""Splitting whole text columns into terms, on the bytes of an Arrow column and without a Python object per term."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODES = np.arange(256)
# Lower-cases A-Z only, so that UTF-8 sequences stay as they are.
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)
# Bytes of terms: every non-ASCII character counts as a letter.
LETTERS = (_LOWER >= 0x61) & (_LOWER <= 0x7A) | (_CODES >= 0x80)
LETTERS_AND_DIGITS = LETTERS | (_CODES >= 0x30) & (_CODES <= 0x39)


def split_terms(texts: pa.Array, term_bytes: np.ndarray) -> pa.ListArray:
    """The terms of each text: the longest runs of ``term_bytes``, with A-Z in lower case.

    ``texts`` holds strings without nulls. A text without terms gives an empty list.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return pa.array([[]] * len(texts), pa.list_(pa.string()))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = term_bytes[data]
    breaks = np.zeros(len(data) + 1, bool)  # between two texts
    breaks[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    first = np.flatnonzero(starts)
    offsets = np.concatenate(([0], np.cumsum(np.flatnonzero(ends) - first + 1))).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]]))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), terms)
# Bytes of words: everything but ASCII white space.
NON_SPACE = (_CODES != 0x20) & ((_CODES < 0x09) | (_CODES > 0x0D))
