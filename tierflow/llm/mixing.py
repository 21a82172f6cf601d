"""Mixes sources to target weights by weighted fair queueing (Demers et al., 1989), in plain SQL.

Each source's documents are shuffled once per epoch. A document's virtual finish time is its
source's cumulative word count through that document, divided by the source's target. All
candidates are range-sorted by finish time and truncated at the budget. The mix, and every prefix
of it, therefore contains the sources in proportion to their targets, to within one document each.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierflow.llm.skew import (
    join_lookup,
    with_row_id,
    deduplicate_by_key,
    running_total,
)
from tierflow.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix. Planning does not shuffle document text.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``.
    ``queue`` has one row per sampled copy of a document, with its ``id``, ``source``, ``size``,
    ``epoch``, ``finish`` time and ``served``, the mix's cumulative word count through that row.
    """

    sources: DataFrame
    queue: DataFrame
    _sized: DataFrame
    _keyed_docs: DataFrame
    _id_col: str

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source size, target and sampled words (``taken``)."""
        copy_counts = self.queue.groupBy("row").agg(count("*").alias("copies"))
        copies = coalesce("copies", lit(0))
        enriched_df = join_lookup(
            self._sized, self.sources, ["source"], spread_by="row"
        )
        return enriched_df.join(copy_counts, "row", "left").select(
            col("id").alias(self._id_col),
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all input columns, once per copy, in queue order."""
        sampled_df = self.queue.select("key", "served").join(
            deduplicate_by_key(self._keyed_docs, "key"), "key"
        )
        return sampled_df.orderBy("served", "key").select("doc.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total word count.

    Each document is sampled at most ``max_epochs`` times. ``weights`` is either a mapping from
    source to weight, where unlisted sources get zero, or a sequence assigned round-robin to the
    sources in code point order, nulls last. Budget that a source cannot fill is redistributed to
    the others by weight.

    Null is treated as its own source. Documents without words use no budget and are included if
    they sort before the cutoff; a source without any words is never sampled. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and an epoch"
        )
    doc_id = col(id_col)
    text = col(text_col)
    source = col(source_col)
    content_hash = xxhash64(source, source.isNull(), text, text.isNull())
    key = concat_ws(":", content_hash.cast("string"), doc_id.cast("string")).alias(
        "key"
    )
    doc_sizes = with_row_id(
        docs.select(
            doc_id.alias("id"),
            key,
            source.alias("source"),
            word_count(text).alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_assign_weights(sources, weights))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_epochs)
    )

    candidates = (
        join_lookup(
            doc_sizes, sources.select("source", "target"), ["source"], spread_by="row"
        )
        .filter(col("target") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("shuffled", xxhash64(lit(seed), "epoch", "key"))
    )
    order_cols = ["epoch", "shuffled", "key", "row"]
    candidates = running_total(
        candidates, "offered", col("size"), order_cols, within=["source"]
    )
    candidates = candidates.withColumn("finish", col("offered") / col("target"))
    queue = running_total(candidates, "served", col("size"), ["finish", *order_cols])
    queue = queue.filter(col("served") <= math.floor(budget)).drop(
        "target", "shuffled", "offered"
    )
    return MixPlan(
        sources, queue, doc_sizes, docs.select(key, struct("*").alias("doc")), id_col
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    sources = sources.withColumn("unnamed", source.isNull())
    ranked_df = running_total(sources, "rank", lit(1), ["unnamed", "source"])
    weight = lit([float(w) for w in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked_df.select("source", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate by water-filling: raise the words per unit weight until no more sources saturate."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_num_saturated = 0.0, -1
    while True:
        is_saturated = weight * words_per_weight >= capacity
        num_saturated, saturated_words, remaining_weight = sources.agg(
            count_if(is_saturated),
            F.sum(when(is_saturated, capacity)),
            F.sum(when(~is_saturated, weight)),
        ).first()
        if num_saturated <= prev_num_saturated or not remaining_weight:
            return least(capacity, weight * words_per_weight)
        words_per_weight = (budget - (saturated_words or 0)) / remaining_weight
        prev_num_saturated = num_saturated
