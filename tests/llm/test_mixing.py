import re
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    frame,
    get_executed_plan,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierflow.llm.mixing import plan_mix

# Document count per source. Sources are sorted by code point, nulls last.
SOURCE_DOC_COUNTS = {"": 20, "B": 300, "a": 100, "\uff21": 60, "😀": 100, None: 30}
ROWS = [
    (1000 * rank + n, "word\t" * (1 + n % 9), source)
    for rank, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for n in range(count)
]


def reference_targets(sizes: dict, weights: dict, budget: float, epochs: int) -> dict:
    targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        newly_capped = {
            s: epochs * sizes[s]
            for s in uncapped_weights
            if uncapped_weights[s] * scale > epochs * sizes[s]
        }
        if not newly_capped:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        targets |= newly_capped


def test_queue_keeps_source_proportions_in_every_prefix_and_stops_at_budget(
    spark, as_on_a_cluster
):
    docs = frame(spark, ROWS, DOCUMENT_SCHEMA)
    mix = plan_mix(docs, (5, 2, 1), budget_share=1.5, max_epochs=2)
    sizes = {
        s: sum(len(text.split()) for _, text, doc_source in ROWS if doc_source == s)
        for s in SOURCE_DOC_COUNTS
    }
    budget = 1.5 * sum(sizes.values())
    targets = reference_targets(
        sizes, dict(zip(SOURCE_DOC_COUNTS, (5, 2, 1) * 2)), budget, epochs=2
    )
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        targets
    )

    queue = mix.queue.orderBy("served").collect()
    sampled_words = Counter()
    assert [row.served for row in queue] == list(accumulate(row.size for row in queue))
    for row in queue:
        sampled_words[row.source] += row.size
        assert row.finish == pytest.approx(
            sampled_words[row.source] / targets[row.source]
        )
        assert all(
            abs(sampled_words[s] - targets[s] * row.served / budget) < 27
            for s in SOURCE_DOC_COUNTS
        )
    assert budget - 9 < sampled_words.total() <= budget

    report_df = mix.report()
    single_partition_inputs = re.findall(
        r"Exchange SinglePartition.*\n(.*)", get_executed_plan(report_df)
    )
    assert all(
        "HashAggregate(keys=[_piece" in plan_node
        for plan_node in single_partition_inputs
    )
    assert "Python" not in get_executed_plan(report_df)
    copies = Counter(row.id for row in queue)
    expected = [
        (doc_id, copies[doc_id] * len(text.split())) for doc_id, text, _ in ROWS
    ]
    assert sorted(collect_sorted_rows(report_df.select("doc_id", "taken"))) == expected
    assert max(copies.values()) == 2
    repartitioned_mix = plan_mix(
        docs.repartition(3), (5, 2, 1), budget_share=1.5, max_epochs=2
    )
    assert [row.doc_id for row in repartitioned_mix.documents().collect()] == [
        row.id for row in queue
    ]


def test_edge_case_and_duplicate_rows_are_sampled_once_per_epoch(spark):
    rows = [(1, text, "a") for text in EDGE_CASE_TEXTS] + [(None, "x y", None)] * 2
    rows += [(2, "long " * 300_000, "a")]
    excluded_rows = [(3, "no weight", "other"), (4, "", "wordless")]
    docs = with_conflicting_columns(frame(spark, rows + excluded_rows, DOCUMENT_SCHEMA))
    mix = plan_mix(docs, {"a": 1, None: 1, "wordless": 1}, budget_share=9, max_epochs=2)
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df.select("doc_id", "text", "source")) == sorted(
        rows * 2, key=repr
    )
    assert Counter(row.copies for row in mix.report().collect()) == {2: len(rows), 0: 2}
