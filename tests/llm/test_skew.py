import random
from itertools import accumulate

from pyspark.sql.functions import col, spark_partition_id

from tests.llm.samples import reference_components, frame, collect_sorted_rows
from tierflow.llm.components import component_ids
from tierflow.llm.skew import join_lookup, running_total


def test_join_spreads_hot_key_across_tasks_and_is_null_safe(spark, as_on_a_cluster):
    skewed_df = spark.range(4000, numPartitions=1).selectExpr(
        "id", "if(id < 10, null, 7L) AS k"
    )
    lookup_df = frame(
        spark, [(7, "hot"), (None, "none"), (8, "unused")], "k long, v string"
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["k"], spread_by="id").withColumn(
        "task", spark_partition_id()
    )
    actual = joined_df.collect()
    assert sorted((row.id, row.v) for row in actual) == [
        (n, "none" if n < 10 else "hot") for n in range(4000)
    ]
    assert len({row.task for row in actual if row.v == "hot"}) > 2


def test_running_totals_accumulate_across_partitions(spark, as_on_a_cluster):
    rows = [
        (group, n, n % 5)
        for group, size in [("a", 300), (None, 40)]
        for n in range(size)
    ]
    df = frame(spark, rows, "g string, n long, v long")
    expected = [
        (*row, total)
        for group in ("a", None)
        for group_rows in [[row for row in rows if row[0] == group]]
        for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
    ]
    assert collect_sorted_rows(
        running_total(df, "t", col("v"), ["n"], ["g"])
    ) == sorted(expected, key=repr)


def test_connected_components_handle_long_chains_hubs_and_cycles(
    spark, as_on_a_cluster
):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 400)),
        (500, 501),
    ]
    edges += [(501, 500), (600, 600)]
    nodes = {node for edge in edges for node in edge}
    components_df = component_ids(
        frame(spark, [(node, -node) for node in nodes], "node long, first_id long"),
        frame(spark, edges, "a long, b long").repartition(6),
    )
    component_by_id = reference_components(
        [-node for node in nodes], [(-a, -b) for a, b in edges]
    )
    assert dict(collect_sorted_rows(components_df)) == {
        node: component_by_id[-node] for node in nodes - {600}
    }
