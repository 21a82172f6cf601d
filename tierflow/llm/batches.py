"""Helpers for tasks that work on Arrow batches of text."""

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

BLOCK_BYTES = 2 << 20


def whole_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``BLOCK_BYTES`` to bound the size of intermediate arrays.

    A text is never split across slices.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = BLOCK_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    Word i is ``distinct[codes[i]]``, and ``texts[i]`` is the index of the text it came from.
    """

    distinct: pa.Array
    codes: np.ndarray
    texts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (U+0009 to U+000D and U+0020)."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    non_empty_mask = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(non_empty_mask).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(non_empty_mask)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their start offsets plus the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
