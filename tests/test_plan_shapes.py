"""Check the physical plan properties that the operators rely on at scale."""

import pytest
from pyspark.sql.functions import col, expr

from stowbook.jobs import reads, reports
from stowbook.plans import scratch
from stowbook.plans.combine import join_aggregate
from stowbook.plans.ranking import top_k_per_group


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_op_filter(spark, sample, plan_of):
    assert "description" not in plan_of(reports.average_photo_size(spark, sample))
    lookup_plan = plan_of(reads.get_photos(spark, sample))
    assert "EqualTo(op,get_photo)" in lookup_plan and "seen_seq" not in lookup_plan


def test_key_filter_is_pushed_down_to_all_relevant_scans(spark, sample, plan_of):
    assert (
        plan_of(reports.total_ram(spark, sample, disk_id=7)).count("EqualTo(disk_id,7)")
        == 2
    )
    assert "EqualTo(description,x)" in plan_of(
        reports.cost_for_description(spark, sample, "x")
    )


@pytest.mark.parametrize("job", [reports.photos_fitting_disk, reports.disk_report])
def test_fitting_photos_avoids_cross_joins_and_python_udfs(spark, sample, plan_of, job):
    plan = plan_of(job(spark, sample))
    assert not [
        node for node in ("NestedLoop", "Cartesian", "Python", "Pandas") if node in plan
    ]


def test_fitting_photos_window_count_is_independent_of_k(spark, sample, plan_of):
    small_k_plan, large_k_plan = (
        plan_of(reports.photos_fitting_disk(spark, sample, k=k)) for k in (2, 200)
    )
    assert small_k_plan.count(") Window\n") == large_k_plan.count(") Window\n") > 0


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", col("id") % 2)
    assert "row_number(), 3, Partial" in plan_of(
        top_k_per_group(df, ["group"], ["id"], 3)
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 4 = 0, id, 0)")
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    root = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        root.removeprefix("file:") in path for path in materialized_df.inputFiles()
    )
