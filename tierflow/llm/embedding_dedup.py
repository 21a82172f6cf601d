"""Embedding deduplication using a robust-pruned graph, as in DiskANN (Subramanya et al., 2019).

1. Collapse identical vectors into a single node.
2. Hierarchically cluster each label's nodes into overlapping cells small enough for one task.
3. Build a robust-pruned graph per shard, then merge each node's adjacency lists.
4. For each node and each of its cells, greedily search the merged graph from the medoid, expanding
   the search while it keeps finding neighbours in range. Verify candidates in double precision.
5. Estimate recall with a brute-force search for a sample of nodes. If it is too low, retry with
   more overlap and a wider search.

Each pair is assigned to the first cell its nodes share, so tasks emit only link counts and local
components rather than pairs. A dense cluster too large for one shard is split across several, and
every pair of those shards is searched. This preserves its link counts at a cost quadratic in the
cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tierflow.llm.batches import list_array, lengths_to_offsets
from tierflow.llm.components import component_ids, connected_components
from tierflow.llm.proximity_graph import (
    ShardGraph,
    chord_distance,
    fit_centres,
    nearest_cells,
    robust_prune,
)
from tierflow.llm.skew import join_lookup, with_row_id
from tierflow.session import materialize, get_task_count

_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class GraphIndex:
    """Parameters for graph construction, search and the recall audit.

    A cell with more than ``shard_size`` nodes is split among at most ``max_centres`` centres, each
    fitted on about ``sample_per_centre`` nodes. Every node is then assigned to up to ``overlap``
    cells. The audit compares ``audit_size`` sampled nodes against all others.
    """

    shard_size: int = 1536
    overlap: int = 2
    max_centres: int = 512
    sample_per_centre: int = 32
    degree: int = 24
    alpha: float = 1.2
    beam: int = 12
    audit_size: int = 1024
    min_recall: float = 0.95
    attempts: int = 3

    def widened(self) -> "GraphIndex":
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=4 * self.beam
        )


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    index: GraphIndex = GraphIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Rows are linked if they have the same label and vector dimension and a cosine similarity of at
    least ``threshold``. A row has no links if its label is null, or its vector is null, empty, all
    zeros or has a null or non-finite element. Exact duplicates are linked to each other. A
    component's id is its smallest non-null row id, and that row is marked as kept.

    Raises ``RuntimeError`` if no attempt reaches ``index.min_recall``.
    """
    vector = col(vector_col)
    label = col(label_col)
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    hashed = embeddings.select(
        col(id_col).alias("id"),
        when(is_valid, xxhash64(label, size(vector))).alias("cell"),
        # These two hashes form a composite key that identifies exact duplicates.
        when(is_valid, xxhash64(label, vector)).alias("hash"),
        xxhash64(vector, label).alias("check"),
        vector.alias("vector"),
    )
    by_vector = hashed.filter("cell IS NOT NULL").groupBy(
        "cell", "hash", "check", "vector"
    )
    nodes = by_vector.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    nodes = with_row_id(nodes, "node")

    for _ in range(index.attempts):
        matches = materialize(
            _search_neighbours(
                _assign_shards(nodes, threshold, index), threshold, index
            )
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        if (
            recall := _estimate_recall(nodes, link_counts, threshold, index.audit_size)
        ) >= index.min_recall:
            break
        index = index.widened()
    else:
        raise RuntimeError(f"recall stays at {recall:.3f}, below {index.min_recall}")

    duplicates = (
        nodes.join(link_counts, "node", "left")
        .join(component_ids(nodes, matches.select("node", "root")), "node", "left")
        .select(
            "hash",
            "check",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    component_id = coalesce("component_id", "id")
    return join_lookup(hashed, duplicates, ["hash", "check"], spread_by="id").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _assign_shards(nodes: DataFrame, threshold: float, index: GraphIndex) -> DataFrame:
    """Return one row per node and ``cell``, with shard number ``part`` out of ``parts``."""
    members = nodes.select("cell", "node", "hash", "copies", "vector")

    def with_large_cell_counts(members: DataFrame) -> DataFrame:
        large_cells = (
            members.groupBy("cell").count().filter(col("count") > index.shard_size)
        )
        return join_lookup(members, large_cells, ["cell"], spread_by="hash")

    expected_max_size = (
        members.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    )
    while expected_max_size > index.shard_size:
        counted = with_large_cell_counts(members)
        split = _split_large_cells(
            counted.filter("count IS NOT NULL"), threshold, index
        )
        members = materialize(
            split.union(counted.filter("count IS NULL").select(*split.columns))
        )
        expected_max_size /= max(2, index.max_centres / index.overlap)
    num_shards = coalesce(ceil(col("count") / index.shard_size), lit(1))
    shard_cols = {"parts": num_shards, "part": _hash_bucket("part", num_shards)}
    return with_large_cell_counts(members).withColumns(shard_cols).drop("count")


def _split_large_cells(
    nodes: DataFrame, threshold: float, index: GraphIndex
) -> DataFrame:
    """Fit centres on a sample of each cell and reassign its nodes to the nearest, in blocks."""
    radius = float(chord_distance(threshold))
    num_centres = ceil(2 * index.overlap * col("count") / index.shard_size)
    num_centres = least(num_centres, lit(index.max_centres)).alias("wanted")
    num_blocks = ceil(col("count") / _BLOCK_ROWS).alias("blocks")

    def fit_cell(sample: pa.Table) -> pa.Table:
        points = _normalize_vectors(sample.sort_by("hash")).astype(np.float32)
        centres = fit_centres(points, sample["wanted"][0].as_py(), min_gap=2 * radius)
        return sample.select(["cell", "blocks"])[:1].append_column(
            "centres", [[centres.tobytes()]]
        )

    def assign_to_centres(block: pa.Table, cell_centres: pa.Table) -> pa.Table:
        block = block.drop_columns("block")
        if not len(block):
            return block
        points = _normalize_vectors(block).astype(np.float32)
        centres = np.frombuffer(cell_centres["centres"][0].as_py(), np.float32)
        centres = centres.reshape(-1, points.shape[1])
        rows, nearest = nearest_cells(points, centres, index.overlap, radius)
        return block.take(rows).set_column(0, "centre", [nearest])

    sample = nodes.filter(
        _hash_bucket("sample", col("count")) < num_centres * index.sample_per_centre
    )
    cell_centres = (
        sample.select("cell", "hash", "vector", num_centres, num_blocks)
        .groupBy("cell")
        .applyInArrow(fit_cell, "cell long, blocks long, centres binary")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    members = nodes.select(lit(0).cast("long").alias("centre"), "*")
    members = members.withColumn("block", _hash_bucket("block", num_blocks)).drop(
        "count"
    )
    cogrouped = members.groupBy("cell", "block").cogroup(
        cell_centres.groupBy("cell", "block")
    )
    assigned = cogrouped.applyInArrow(assign_to_centres, members.drop("block").schema)
    return assigned.withColumn("cell", xxhash64("cell", "centre")).drop("centre")


def _build_merged_graph(members: DataFrame, index: GraphIndex) -> DataFrame:
    """Return each ``node`` with its ``cells`` and the union of its ``neighbours`` across them."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash")
        neighbour_idx = robust_prune(
            _normalize_vectors(shard).astype(np.float32), index.degree, index.alpha
        )
        neighbours = shard["node"].to_numpy()[neighbour_idx[neighbour_idx >= 0]]
        adjacency = list_array(
            lengths_to_offsets((neighbour_idx >= 0).sum(axis=1)), neighbours
        )
        return shard.select(["node", "cell"]).append_column("neighbours", adjacency)

    shards = members.repartition(get_task_count(members.sparkSession), "cell", "part")
    shard_graphs = shards.groupBy("cell", "part").applyInArrow(
        build_shard_graph, "node long, cell long, neighbours array<long>"
    )
    return shard_graphs.groupBy("node").agg(
        collect_list("cell").alias("cells"),
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
    )


def _search_neighbours(
    members: DataFrame, threshold: float, index: GraphIndex
) -> DataFrame:
    """Search each cell's shard pairs, returning one row per shard pair and linked ``node``.

    ``links`` counts the node's neighbours, including their exact duplicates. ``root`` is the root
    of its local component.
    """

    def search_shard_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by("hash").combine_chunks()
        base_idx = np.flatnonzero(pc.equal(group["part"], group["host"]))
        query_idx = np.flatnonzero(pc.equal(group["part"], group["guest"]))
        src = dst = np.empty(0, np.int64)
        if len(base_idx) and len(query_idx):
            src, dst = _find_verified_pairs(
                group, base_idx, query_idx, threshold, index.beam
            )
        nodes = group["node"].to_numpy()
        copies = group["copies"].to_numpy()
        link_counts = sum(
            np.bincount(a, copies[b], len(nodes)) for a, b in [(src, dst), (dst, src)]
        )
        roots = nodes[connected_components(len(nodes), src, dst)]
        result = pa.table(
            {"node": nodes, "links": link_counts.astype(np.int64), "root": roots}
        )
        return result.filter(link_counts > 0)

    shard_pairs = (
        members.join(_build_merged_graph(members, index), "node")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"host": least("part", "other"), "guest": greatest("part", "other")}
        )
        .withColumn("neighbours", when(col("part") == col("host"), col("neighbours")))
        .repartition(get_task_count(members.sparkSession), "cell", "host", "guest")
    )
    return shard_pairs.groupBy("cell", "host", "guest").applyInArrow(
        search_shard_pair, "node long, links long, root long"
    )


def _find_verified_pairs(
    group: pa.Table,
    base_idx: np.ndarray,
    query_idx: np.ndarray,
    threshold: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct, verified (query row, base row) pairs assigned to this cell."""
    vectors = _normalize_vectors(group)
    vectors_f32 = vectors.astype(np.float32)
    adjacency = group["neighbours"].take(base_idx).combine_chunks()
    targets = (
        pc.index_in(adjacency.flatten(), group["node"].take(base_idx))
        .fill_null(-1)
        .to_numpy()
    )
    edges = np.zeros((len(base_idx), len(base_idx)), bool)
    edges[
        pc.list_parent_indices(adjacency).to_numpy()[targets >= 0],
        targets[targets >= 0],
    ] = True

    same_shard = base_idx[0] == query_idx[0]
    candidates = ShardGraph(vectors_f32[base_idx], edges).in_range(
        vectors_f32[query_idx], threshold, beam_width, same_shard
    )
    if same_shard:
        candidates = np.tril(candidates | candidates.T, -1)
    rows = np.flatnonzero(candidates.any(axis=1))
    cols = np.flatnonzero(candidates.any(axis=0))
    candidates = candidates[np.ix_(rows, cols)]
    query_idx = query_idx[rows]
    base_idx = base_idx[cols]

    cells = group["cells"].combine_chunks()
    unique_cells, cell_idx = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(group), len(unique_cells)), np.float32)
    membership[pc.list_parent_indices(cells).to_numpy(), cell_idx] = 1
    earlier_cells = membership[:, unique_cells < group["cell"][0].as_py()]
    owned_by_cell = earlier_cells[query_idx] @ earlier_cells[base_idx].T == 0
    src, dst = np.nonzero(
        candidates
        & owned_by_cell
        & (vectors[query_idx] @ vectors[base_idx].T >= threshold)
    )
    return query_idx[src], base_idx[dst]


def _estimate_recall(
    nodes: DataFrame, link_counts: DataFrame, threshold: float, sample_size: int
) -> float:
    """Estimate link recall on a sample, as the lower of mean per-node recall and overall recall.

    Links between exact duplicates are excluded. Returns 1 if the sample has no other links.
    """
    projected = nodes.select("cell", "node", "copies", "vector", "hash")
    sample = projected.orderBy("hash").limit(sample_size).toArrow()
    queries_by_cell = {}
    for cell in pc.unique(sample["cell"]):
        cell_rows = sample.filter(pc.equal(sample["cell"], cell))
        queries_by_cell[cell.as_py()] = cell_rows[
            "node"
        ].to_numpy(), _normalize_vectors(cell_rows)

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                for cell in queries_by_cell.keys() & set(block["cell"].to_pylist()):
                    cell_rows = block.filter(pc.equal(block["cell"], cell))
                    node_ids, vectors = queries_by_cell[cell]
                    is_match = vectors @ _normalize_vectors(cell_rows).T >= threshold
                    is_match &= node_ids[:, None] != cell_rows["node"].to_numpy()
                    counts = is_match @ cell_rows["copies"].to_numpy()
                    yield pa.record_batch(
                        {"node": node_ids[counts > 0], "due": counts[counts > 0]}
                    )

    ground_truth = projected.mapInArrow(
        count_true_links, "node long, due long"
    ).groupBy("node")
    joined = (
        ground_truth.agg(F.sum("due").alias("due"))
        .join(link_counts, "node", "left")
        .fillna(0)
    )
    return joined.selectExpr(
        "least(avg(links / due), sum(links) / sum(due), 1d)"
    ).first()[0]


def _hash_bucket(salt: str, num_buckets: Column) -> Column:
    """Return a deterministic bucket in ``[0, num_buckets)`` from the salt, cell and vector hash."""
    return pmod(xxhash64(lit(salt), "cell", "hash"), num_buckets)


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow and underflow."""
    matrix = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
