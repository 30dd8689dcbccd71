"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import jan
from trendweave import runtime
from trendweave.feeds import COINS, POSTS
from trendweave.operators.merge import merge
from trendweave.operators.relational import join_summary
from trendweave.plans.extract import flatten_and_enrich
from trendweave.quality.checks import measure
from trendweave.quality.suites import load_suites
from trendweave.queries import catalog
from trendweave.queries.defaults import NOW
from trendweave.sources.dataset import Dataset
from trendweave.sources.payloads import accepted_records
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import conform_to_schema


def create_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set("spark.sql." + name.replace("_", "."), value)
    return session


@pytest.fixture
def data(spark, data_root):
    return Dataset(
        create_session(spark, maxMetadataStringLength="1000"), data_root / "sf0.001"
    )


@pytest.fixture
def plan_of(capsys, data):
    def explain(df_or_name):
        (
            catalog()[df_or_name](data.spark, data.folder)
            if isinstance(df_or_name, str)
            else df_or_name
        ).explain()
        return capsys.readouterr().out

    return explain


def test_extraction_parses_and_scores_once_without_a_shuffle(data, plan_of):
    plan = plan_of(
        accepted_records(flatten_and_enrich(data.read(POSTS.responses), POSTS, data))
    )
    assert (
        plan.count("StructField(children"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_only_single_file_input_is_repartitioned_before_parsing(
    data, data_root, plan_of, tmp_path
):
    single_file_dataset = Dataset(data.spark, data_root / "sf0.1")
    directory_dataset = Dataset(data.spark, tmp_path)
    single_file_dataset.read(POSTS.responses).write.parquet(
        directory_dataset.path(POSTS.responses)
    )
    assert ("Exchange" in plan_of(single_file_dataset.read(POSTS.responses))) == (
        data.spark.sparkContext.defaultParallelism > 1
    )
    assert "Exchange" not in plan_of(directory_dataset.read(POSTS.responses)) + plan_of(
        single_file_dataset.read(POSTS.table)
    )


def test_staged_csv_lines_are_parsed_once(plan_of):
    assert plan_of("load_staged_coins").count("from_csv") == 1


def test_quality_suite_uses_single_scan(data, plan_of):
    assert (
        plan_of(
            measure(data.snapshot(POSTS, scored=True), load_suites()[0].checks, NOW)
        ).count("FileScan")
        == 1
    )


def test_daily_metrics_uses_single_shuffle_and_prunes_columns(plan_of):
    plan = plan_of("daily_metrics")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 1)
    assert "struct<run_date:date,title:string,selftext:string>" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        ("daily_sentiment", r"GreaterThanOrEqual\(extracted_at"),
        ("community_sentiment_trends", r"GreaterThanOrEqual\(run_date"),
        ("coin_mentions", r"StringContains\(title"),
    ],
)
def test_filters_are_pushed_down_and_posts_are_scored_once(plan_of, query, pushed):
    plan = plan_of(query)
    assert re.search(rf"PushedFilters: \[[^\]]*{pushed}", plan)
    assert plan.count("ArrowEvalPython") == 1


def test_only_top_n_posts_are_scored(plan_of):
    plan = plan_of("top_posts_by_engagement")
    assert plan.index("ArrowEvalPython") < plan.index("TakeOrderedAndProject")


@pytest.mark.parametrize("query", ["flag_repos", "language_popularity"])
def test_relevance_flag_builds_search_text_once_with_codegen(plan_of, query):
    plan = plan_of(query)
    assert plan.count("lower(") == 1 and "lambdafunction" not in plan


@pytest.mark.parametrize("query", ["daily_metrics", "ecosystem_health"])
def test_ai_metrics_pass_only_flagged_text_to_sentiment_udf(plan_of, query):
    assert re.search(
        r"ArrowEvalPython \[sentiment\(CASE WHEN ai_related", plan_of(query)
    )


def test_topic_matching_uses_equi_join_without_python_udf(plan_of):
    plan = plan_of("topic_daily_counts")
    assert (
        re.search(r"BroadcastHashJoin \[[^\]]*anchor", plan)
        and "Python" not in plan
        and "NestedLoop" not in plan
    )


def test_merge_aggregates_only_incoming_batch(data, plan_of, tmp_path):
    warehouse = Warehouse(data.spark, tmp_path)
    batch_df = data.snapshot(COINS)
    warehouse.append(COINS.table, batch_df)
    plan = plan_of(merge(warehouse.read(COINS.table), batch_df, COINS.table))
    plan_above_target_scan = plan[: plan.index(str(tmp_path))]
    assert (
        "Aggregate" not in plan_above_target_scan
        and "Exchange" not in plan_above_target_scan
    )


def test_community_top_posts_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("community_top_posts"))


def test_skewed_join_key_is_split_across_tasks(spark):
    session = create_session(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_forceOptimizeSkewedJoin="false",
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
        shuffle_partitions="32",
    )
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = session.range(90_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).withColumn("task", F.spark_partition_id())
    assert len({row.task for row in joined_df.collect() if row.key == -1}) >= 4


def test_write_parallelism_scales_with_partition_size(spark, tmp_path):
    session = create_session(spark, adaptive_advisoryPartitionSizeInBytes="64k")
    run_date = F.when(F.col("id") % 1000 == 0, jan(1)).otherwise(jan(2))
    warehouse = Warehouse(session, tmp_path)
    df = session.range(100_000, numPartitions=8).withColumn("run_date", run_date)
    warehouse.append(COINS.table, conform_to_schema(df, COINS.table, NOW))
    small_partition_file_count, large_partition_file_count = (
        len(list(tmp_path.glob(f"*/run_date={jan(n)}/*/*.parquet"))) for n in (1, 2)
    )
    assert small_partition_file_count == 1 and large_partition_file_count >= 4


def mock_session_without_checkpoint_dir(master):
    """A stand-in for a session that has no checkpoint folder."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert runtime.scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
