"""Shuffle-free byte-level BPE encoding and decoding using a pretrained rank file."""

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, greatest, lit, when
from pyspark.sql.types import StructType

from tierflow.llm.batches import (
    iter_block_slices,
    list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    whole_text,
)
from tierflow.llm.pretokenize import PreTokenizer

CACHED_PIECES = 1 << 17
# Pieces up to this many bytes use the vectorized merge; longer ones use a heap.
SHORT_PIECE_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens ordered by rank, which is also the token id. Must include all 256 single bytes."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = pc.binary_length(self.tokens).to_numpy()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = np.fromiter(merges, np.int64)
        self.merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens.get(rank, b"") for rank in range(max(tokens, default=0) + 1)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_known, flat_ids, None)).cast(
            pa.binary()
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(list_array(offsets, tokens), b""), None
        )


class Encoder:
    """Per-task BPE encoder that caches the token ids of short pieces until the cache is full."""

    def __init__(self, vocabulary: Vocabulary, pre_tokenizer: PreTokenizer):
        self._vocabulary = vocabulary
        self._pre_tokenizer = pre_tokenizer
        self._pairs = pd.Index(vocabulary.pairs)
        self._merges: dict[int, int] = {}
        size = len(vocabulary.tokens)
        self._cached = vocabulary.tokens
        self._cached_ids = list_array(
            np.arange(size + 1), np.arange(size, dtype=np.int32)
        )
        self._room = CACHED_PIECES

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and the starting byte offset of each token."""
        pieces = self._pre_tokenizer.split(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        ids_per_piece = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = ids_per_piece.flatten().to_numpy()
        text_bounds = ids_per_piece.offsets.to_numpy()[pieces.offsets.to_numpy()]
        offsets = lengths_to_offsets(self._vocabulary.lengths[ids])
        offsets = offsets[:-1] - np.repeat(
            offsets[text_bounds[:-1]], np.diff(text_bounds)
        )
        return list_array(text_bounds, ids), list_array(
            text_bounds, offsets.astype(np.int32)
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        indices = pc.index_in(pieces, self._cached).fill_null(-1).to_numpy().copy()
        is_short = pc.binary_length(pieces).to_numpy() <= SHORT_PIECE_LENGTH
        short_idx, long_idx = (
            np.flatnonzero((indices < 0) & mask) for mask in (is_short, ~is_short)
        )
        long_ids = [
            self._merge_long(piece) for piece in pieces.take(long_idx).to_pylist()
        ]
        new_ids = self._merge_short(pieces.take(short_idx)), pa.array(
            long_ids, self._cached_ids.type
        )
        ids = pa.concat_arrays([self._cached_ids, *new_ids])
        indices[np.concatenate([short_idx, long_idx])] = np.arange(
            len(self._cached), len(ids)
        )
        if num_to_cache := min(self._room, len(short_idx)):
            self._cached = pa.concat_arrays(
                [self._cached, pieces.take(short_idx[:num_to_cache])]
            )
            self._cached_ids = ids[: len(self._cached)]
            self._room -= num_to_cache
        return ids.take(indices)

    def _ranks(self, ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id with the next in its row, or ``_NO_MERGE`` if none."""
        keys = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
        ranks = self._vocabulary.merged[self._pairs.get_indexer(keys.ravel())].reshape(
            keys.shape
        )
        return np.pad(ranks, [(0, 0), (0, 1)], constant_values=_NO_MERGE)

    def _merge_short(self, pieces: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges to short pieces, longest first.

        Pieces with the same token count form a matrix. Each row merges its lowest-ranked pair and
        moves to the next narrower matrix, until it has no merges left.
        """
        data, offsets = get_bytes_and_offsets(pieces)
        lengths = np.diff(offsets)
        max_width = lengths.max(initial=1)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        result = np.full((len(pieces), max_width), -1, np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = self._vocabulary.byte_ids[
                data[offsets[new_rows, None] + np.arange(width)]
            ]
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate([ids, new_ids])
            ranks = self._ranks(ids)
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged_ids != _NO_MERGE
            result[rows[~can_merge], :width] = ids[~can_merge]
            rows = rows[can_merge]
            ids = ids[can_merge]
            merge_pos = merge_pos[can_merge]
            ids = np.where(
                np.arange(width - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(rows)), merge_pos] = merged_ids[can_merge]
        return list_array(
            lengths_to_offsets((result >= 0).sum(axis=1)), result[result >= 0]
        )

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Apply BPE merges with a heap in O(n log n), lowest rank first and leftmost on ties."""
        vocabulary, size = self._vocabulary, len(piece)
        if not self._merges:
            self._merges = dict(
                zip(vocabulary.pairs.tolist(), vocabulary.merged.tolist())
            )
        # Doubly linked list of tokens. Id -1 marks removed positions and the sentinel at both ends.
        ids = array(
            "i", np.append(vocabulary.byte_ids[np.frombuffer(piece, np.uint8)], -1)
        )
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", [*range(1, size + 1), size])

        def get_heap_entry(pos: int) -> int | None:
            rank = self._merges.get(ids[pos] << 32 | ids[next_pos[pos]])
            return None if rank is None else rank << 32 | pos

        heap = [
            entry for entry in map(get_heap_entry, range(size)) if entry is not None
        ]
        heapq.heapify(heap)
        while heap:
            min_entry = heapq.heappop(heap)
            pos = min_entry & 0xFFFFFFFF
            if get_heap_entry(pos) == min_entry:
                ids[pos], ids[next_pos[pos]] = min_entry >> 32, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for entry in (get_heap_entry(prev_pos[pos]), get_heap_entry(pos)):
                    if entry is not None:
                        heapq.heappush(heap, entry)
        merged_ids = np.frombuffer(ids, np.int32)
        return merged_ids[merged_ids >= 0]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, returning the ``keep`` columns, ``token_ids`` and ``offsets``.

    ``offsets`` holds each token's starting byte offset. No special tokens are used. Null and empty
    texts produce empty lists. If ``round_trip`` is set, the same task also decodes the ids into
    ``decoded``. Output columns replace any ``keep`` columns with the same name.
    """
    token_schema = (
        "token_ids array<int>, offsets array<int>" + ", decoded binary" * round_trip
    )
    token_schema = StructType.fromDDL(token_schema)
    keep = [name for name in keep if name not in token_schema.names]
    schema = StructType(docs.select(*keep).schema.fields + token_schema.fields)
    pre_tokenizer = PreTokenizer()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, pre_tokenizer)
        for batch in batches:
            for rows in iter_block_slices(batch.column(0)):
                texts, *passthrough_cols = batch[rows].columns
                ids, offsets = encoder.encode(texts)
                decoded = [vocabulary.decode(ids)] if round_trip else []
                yield pa.record_batch(
                    [*passthrough_cols, ids, offsets, *decoded], schema.names
                )

    df = docs.select(whole_text(text_col), *keep).toDF(
        *(f"c{i}" for i in range(len(keep) + 1))
    )
    return df.mapInArrow(encode_batches, schema)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, or null if the list is null or has a null or unknown id."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return decode_ids(token_ids)


def tokens_between(
    token_ids: Column, offsets: Column, start: Column, stop: Column
) -> Column:
    """Return the token ids covering the byte range ``[start, stop)``, for partial decoding."""
    first = greatest(F.size(F.filter(offsets, lambda offset: offset <= start)), lit(1))
    last = F.size(F.filter(offsets, lambda offset: offset < stop))
    return F.slice(token_ids, first, when(start < stop, last - first + 1).otherwise(0))
