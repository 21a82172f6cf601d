"""Tests for Spark session configuration and temporary storage."""

from tierflow.lake import Lake
from tierflow.session import (
    LISTING_PARALLELISM_KEY,
    build_session,
    materialize,
    create_temp_dir,
    clone_session,
)


def test_defaults_do_not_override_existing_config(spark):
    session = build_session("tierflow-tests")
    assert session.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert session.conf.get(LISTING_PARALLELISM_KEY) == "32"


def test_temp_data_is_stored_in_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_temp_dir(spark) != create_temp_dir(spark)
    assert Lake.scratch(spark).root.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cloned_session_inherits_config_and_isolates_overrides(spark, settings):
    inherited_key = "spark.sql.shuffle.partitions"
    overridden_key = "spark.sql.session.timeZone"
    settings({inherited_key: "3"})
    build_session("tierflow-tests", {"spark.executor.memory": "1g"})
    clone = clone_session(spark, {overridden_key: "Asia/Tokyo"})
    assert (clone.conf.get(inherited_key), clone.conf.get(overridden_key)) == (
        "3",
        "Asia/Tokyo",
    )
    assert spark.conf.get(overridden_key) != "Asia/Tokyo"
