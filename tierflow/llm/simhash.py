"""Near-duplicate text detection with SimHash (Charikar, 2002).

Candidates come from multi-index hashing (Norouzi et al., 2012): two fingerprints within a small
Hamming distance are even closer in one of their two halves. Each half is used as a hash table key,
each fingerprint probes a small Hamming ball around its own key, and candidates are verified on all
64 bits. Oversized buckets are neither scanned nor truncated: their remaining bits are split in half
and indexed in the same way. The search is exact.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tierflow.llm.components import component_ids
from tierflow.llm.skew import join_lookup, with_row_id, deduplicate_by_key
from tierflow.session import materialize

HASH_SEED = 42
CHUNK_BYTES = 1 << 20
# Larger buckets are split further. A bucket with eight unindexed bits cannot exceed this size.
MAX_BUCKET_SIZE = 256
_SEGMENT_BITS = (32, 16, 8)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half its shingles' XXH64.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. A text with fewer than ``shingle_words`` words forms a single shingle. Null or a text
    without words returns zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated first, so any number of copies adds only one row to the search. Null ids are
    ignored when choosing a component id.
    """
    fingerprint_col = fingerprint(col(text_col), shingle_words).alias("node")
    fingerprints = with_row_id(docs.select(col(id_col).alias("id"), fingerprint_col))
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = component_ids(
        nodes, find_close_pairs(nodes.select("node"), max_distance)
    )
    duplicate_groups = (
        nodes.join(components, "node", "left")
        .filter((col("copies") > 1) | col("component_id").isNotNull())
        .select("node", coalesce("component_id", "first_id").alias("component_id"))
    )
    return join_lookup(
        fingerprints, duplicate_groups, ["node"], spread_by="row"
    ).select(
        col("id").alias(id_col),
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns.

    Exactly one row is kept per component, even with duplicate rows or ids. A row with a null id is
    kept only if every id in its component is null.
    """
    doc_id, text = col(id_col), col(text_col)
    key_fields = {"unnamed": doc_id.isNull(), "id": doc_id, "text": xxhash64(text)}
    key = struct(*(field.alias(name) for name, field in key_fields.items()))
    texts = docs.select(key.alias("key"), text.alias("text"))
    components = near_duplicates(texts, shingle_words, max_distance, id_col="key")
    canonical_keys = (
        components.filter("key = component_id")
        .select(to_json("key").alias("key"))
        .distinct()
    )
    keyed_docs = docs.select(to_json(key).alias("key"), struct("*").alias("doc"))
    return (
        deduplicate_by_key(keyed_docs, "key")
        .join(canonical_keys, "key")
        .select("doc.*")
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find pairs within Hamming distance ``max_distance`` in a single column of distinct longs.

    A pair is returned once for each hash table that matches it.
    """
    entries = fingerprints.toDF("entry").withColumn("mask", lit(0).cast("long"))
    probes = entries.select(
        col("entry").alias("probe"), col("entry").alias("target"), "mask"
    )
    bucket_cols = ["mask", "key"]
    probe_states = [(0, 0)]
    pair_dfs = []
    for segment_bits in _SEGMENT_BITS:
        entries, probes, probe_states = _refine_index(
            entries, probes, probe_states, segment_bits, max_distance
        )
        bucket_sizes = entries.groupBy(*bucket_cols).count()
        is_last_level = segment_bits == _SEGMENT_BITS[-1]
        if (
            is_last_level
            or (
                oversized_buckets := materialize(
                    bucket_sizes.filter(col("count") > max_bucket_size)
                )
            ).isEmpty()
        ):
            pair_dfs.append(_verify_candidates(probes, entries, max_distance))
            break
        entries = join_lookup(
            entries, oversized_buckets, bucket_cols, spread_by="entry"
        )
        probes = join_lookup(probes, oversized_buckets, bucket_cols, spread_by="probe")
        within_limit = col("count").isNull()
        pair_dfs.append(
            _verify_candidates(
                probes.filter(within_limit), entries.filter(within_limit), max_distance
            )
        )
        entries, probes = (
            materialize(df.filter(~within_limit).drop("count"))
            for df in (entries, probes)
        )
    return reduce(DataFrame.union, pair_dfs)


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to their buckets and filter by full Hamming distance.

    For two fingerprints in the same bucket, only the larger one's probe emits the pair.
    """
    is_flipped = (col("target") != col("probe")).alias("flipped")
    return (
        probes.select("mask", "key", "probe", is_flipped)
        .join(entries, ["mask", "key"])
        .filter(col("flipped") | (col("entry") < col("probe")))
        .filter(_hamming_distance("probe", "entry") <= max_distance)
        .select("probe", "entry")
    )


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def _refine_index(
    entries: DataFrame,
    probes: DataFrame,
    probe_states: list[tuple[int, int]],
    segment_bits: int,
    radius: int,
) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """Extend every bucket key with each half of the bits not yet covered by its ``mask``.

    A probe state is a mask and the number of bits already flipped within it. If ``remaining`` more
    bits may differ, either the first half differs in at most ``remaining // 2`` bits or the second
    in at most ``(remaining - 1) // 2``.
    """
    entry_steps = lit(None)
    probe_steps = lit(None)
    next_states = set()
    for mask, num_flipped in probe_states:
        unindexed_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        remaining = radius - num_flipped
        hamming_balls = [
            (unindexed_bits[:segment_bits], remaining // 2),
            (unindexed_bits[segment_bits:], (remaining - 1) // 2),
        ]
        steps = [
            (mask | sum(half), sum(flipped_bits))
            for half, max_flips in hamming_balls
            for count in range(max_flips + 1)
            for flipped_bits in combinations(half, count)
        ]
        next_states |= {
            (next_mask, num_flipped + flip.bit_count()) for next_mask, flip in steps
        }
        matches_mask = col("mask") == _to_signed_int64(mask)
        tables = [(mask | sum(half), 0) for half, _ in hamming_balls]
        entry_steps = when(matches_mask, _steps_to_array(tables)).otherwise(entry_steps)
        matches_state = matches_mask & (
            _hamming_distance("probe", "target") == num_flipped
        )
        probe_steps = when(matches_state, _steps_to_array(steps)).otherwise(probe_steps)
    entries = entries.select("entry", inline(entry_steps)).drop("flip")
    # Bit flips are symmetric within a pair, so only probe from the larger key to the smaller.
    next_target = col("target").bitwiseXOR(col("flip"))
    probes = (
        probes.select("probe", "target", inline(probe_steps))
        .filter((col("target") != col("probe")) | (next_target <= col("probe")))
        .select("probe", next_target.alias("target"), "mask")
    )
    return (
        entries.withColumn("key", col("entry").bitwiseAND(col("mask"))),
        probes.withColumn("key", col("target").bitwiseAND(col("mask"))),
        sorted(next_states),
    )


def _steps_to_array(steps: list[tuple[int, int]]) -> Column:
    json_rows = ",".join(
        f'{{"mask":{_to_signed_int64(mask)},"flip":{_to_signed_int64(flip)}}}'
        for mask, flip in steps
    )
    return from_json(lit(f"[{json_rows}]"), "array<struct<mask long, flip long>>")


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _simhash(text: bytes, shingle_words: int) -> np.int64:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def _iter_shingle_chunks(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk at a time to limit memory use on very large texts."""
    words: list[bytes] = []
    start, is_short_text = 0, True
    while start < len(text):
        space_match = re.compile(rb"\s").search(text, start + CHUNK_BYTES)
        stop = space_match.end() if space_match else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= length:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(length))))
            words, is_short_text = words[len(words) - length + 1 :], False
        start = stop
    if is_short_text and words:
        yield iter([b" ".join(words)])
