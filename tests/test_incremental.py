"""Tests for incremental processing: check state, load-date pruning, digests, bucketing and file ingestion."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    body,
    create_table_df,
    jan,
    append_input_file,
    post_record,
    make_response,
    create_df,
    write_inputs,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators.merge import build_changes
from trendweave.plans import daily_run
from trendweave.plans.daily_run import RUN_LEDGER, run_daily
from trendweave.quality import comparison
from trendweave.quality.checks import (
    BusinessRule,
    Distribution,
    Range,
    SqlCheck,
    depends_on_row_alone,
    measure,
)
from trendweave.quality.suites import Suite, load_suites, run_suite
from trendweave.sources import catalog, dataset
from trendweave.sources.arrivals import IncrementalFileLoader
from trendweave.sources.dataset import Dataset
from trendweave.sources.files import FileSystemClient
from trendweave.sources.summaries import load_date_summary
from trendweave.sources.warehouse import MergeCounts, Warehouse
from trendweave.tables import conform_to_schema


def random_repos(rng, *days):
    def make_repo(id, day):
        stars = rng.choice([None, -1, 0, 7, 900])
        forks = 10**9 + rng.randrange(3)
        return {
            "id": id,
            "run_date": jan(day),
            "stars": stars,
            "forks": forks,
            "extracted_at": at(day, 1),
        }

    return [
        make_repo(id, day) | {"ai_related": True}
        for day in days
        for id in range(rng.randint(1, 9))
    ]


def test_suite_reads_only_changed_partitions_and_matches_full_scan(
    spark, warehouse, days_read
):
    rng, table = random.Random(0), REPOS.table
    extra_checks = (
        Range("r", "stars", 0, 10),
        Distribution("d", "forks"),
        SqlCheck("mean", averages="stars / 7"),
    )
    suite = Suite(table.name, (*load_suites()[1].checks, *extra_checks))

    def run_and_get_days_read(now):
        days_read.clear()
        actual = collect_dicts(
            run_suite(warehouse, suite, now)
            .filter("check_name != 'table_exists'")
            .drop("table_name")
        )
        scanned_days = set(days_read)
        expected = collect_dicts(measure(warehouse.read(table), suite.checks, now))
        assert_same_rows(
            *([row | {"message": None} for row in rows] for rows in (actual, expected))
        )
        return scanned_days

    future_dated_row = {"id": 99, "run_date": jan(2), "created_at": at(6, 18)}
    warehouse.append(
        table,
        create_table_df(
            spark, table, [*random_repos(rng, 1, 2, 3, 4, 5), future_dated_row]
        ),
    )
    assert run_and_get_days_read(at(5, 12)) == {jan(day) for day in range(1, 6)}

    updates_df = create_table_df(spark, table, random_repos(rng, 3, 6)).withColumn(
        "seq", F.lit(1)
    )
    warehouse.add_changes(table, build_changes(updates_df, table, ["seq"]))
    warehouse.rewrite(table, [jan(1)], lambda df: df.limit(0))
    assert run_and_get_days_read(at(6, 12)) == {jan(1), jan(2), jan(3), jan(6)}
    assert run_and_get_days_read(at(7, 12)) == set()


def test_changed_rule_is_recomputed_and_time_dependent_rule_is_never_cached(
    spark, warehouse
):
    coins = [{"id": "a", "run_date": jan(day), "market_cap": day} for day in (1, 2, 3)]
    warehouse.append(COINS.table, create_table_df(spark, COINS.table, coins))

    def count_matching_rows(condition, now):
        results_df = run_suite(
            warehouse, Suite(COINS.table.name, (SqlCheck("n", counts=condition),)), now
        )
        return dict(collect_sorted_tuples(results_df, "check_name", "metric_value"))[
            "sql_check_n"
        ]

    assert [
        count_matching_rows(f"market_cap > {threshold}", at(3)) for threshold in (1, 2)
    ] == [2, 1]
    assert [count_matching_rows("run_date < today", at(day)) for day in (3, 4)] == [
        2,
        3,
    ]
    assert count_matching_rows("no_such_column > 0", at(3)) is None


def test_detects_cacheable_expressions_and_rejects_invalid_since():
    assert depends_on_row_alone(
        "if(score > 0, abs(x), NULL) IN (1, 2) AND current_price > 0"
    )
    uncacheable = (
        "x < Current_Date",
        "x > now()",
        "x IN (SELECT y FROM t)",
        "rand() < 0.5",
        "my_own(x)",
        "x >= as_of",
    )
    assert not any(map(depends_on_row_alone, uncacheable))
    with pytest.raises(ValueError, match="since"):
        BusinessRule("r", aggregate="count(*) > 0", since=("extracted_at", "midnight"))


def test_load_date_filter_prunes_partitions_and_includes_late_arriving_rows(
    spark, warehouse, capsys
):
    on_time_rows = [
        {"id": "a", "run_date": jan(day), "extracted_at": at(day, 1)}
        for day in (1, 2, 3, 29, 30)
    ]
    late_row = {"id": "late", "run_date": jan(2), "extracted_at": at(30, 23.9)}
    warehouse.append(
        COINS.table,
        create_table_df(
            spark,
            COINS.table,
            [*on_time_rows, late_row, {"id": "b", "run_date": jan(3)}],
        ),
    )
    load_date_summary(warehouse, COINS.table).updated()
    warehouse.append(
        COINS.table,
        create_table_df(
            spark, COINS.table, [late_row | {"id": "unsummarised", "run_date": jan(1)}]
        ),
    )

    loaded_today_df = (
        Dataset(spark, warehouse.root).loaded_on(jan(30)).read(COINS.table)
    )
    loaded_today_df.explain("formatted")
    scanned_partitions = re.search(
        r"PartitionFilters: \[run_date#\d+ IN \((.*)\)\]", capsys.readouterr().out
    )[1]
    assert sorted(scanned_partitions.split(",")) == [
        str(jan(day)) for day in (1, 2, 30)
    ]
    assert collect_sorted_tuples(loaded_today_df, "id", "run_date") == [
        ("a", jan(30)),
        ("late", jan(2)),
        ("unsummarised", jan(1)),
    ]


@pytest.mark.parametrize("source_key", [("id", "day"), ()])
def test_key_comparison_groups_only_mismatched_buckets(spark, source_key):
    source_df = spark.range(30_000).select(
        "id", F.date_add(F.lit(jan(1)), (F.col("id") % 3).cast("int")).alias("day")
    )
    duplicate_and_new_df = create_df(
        spark,
        [(9, jan(1)), (9, jan(1)), (None, jan(1)), (-1, None)],
        id="bigint",
        day="date",
    )
    target_df = source_df.filter("id >= 5").union(duplicate_and_new_df)
    result_df = comparison.compare_tables(
        source_df, target_df, "keys", [["id", "day"]], source_key=source_key
    )
    assert collect_sorted_tuples(
        result_df.drop("key_columns", "difference_percentage")
    ) == [(30_000, 29_999, "PASS", 5, 2, 29_995)]
    _, prefiltered_df = comparison._prefilter_keys_by_digest(
        source_df, target_df, ["id", "day"], is_unique=bool(source_key)
    )
    assert prefiltered_df.count() < (100 if source_key else 30_100)


def test_value_comparison_groups_only_mismatched_buckets(spark):
    source_df = spark.range(30_000).selectExpr(
        "id", "id % 7 AS stars", "array('a', NULL) AS tags", "'x' AS name"
    )
    overrides = {
        "stars": F.expr("if(id < 10, NULL, stars)"),
        "tags": F.expr("if(id = 20, array(NULL, 'a'), tags)"),
    }
    duplicates_df = source_df.filter("id IN (30, 31)").withColumn(
        "name", F.expr("if(id = 30, 'y', name)")
    )
    target_df = source_df.filter("id >= 5").withColumns(overrides).union(duplicates_df)
    for source_key in (["id"], []):
        result_df = comparison.compare_values(source_df, target_df, ["id"], source_key)
        assert collect_sorted_tuples(result_df) == [
            ("name", 29_995, 1),
            ("stars", 29_995, 5),
            ("tags", 29_995, 1),
        ]
    _, prefiltered_df = comparison._prefilter_values_by_digest(
        source_df, target_df, ["id"], ["stars", "tags", "name"]
    )
    assert prefiltered_df.count() < 300


def test_bucketed_upsert_shuffles_only_incoming_batch(
    spark, tmp_path, monkeypatch, capsys
):
    def create_coins_df(seq, ids, *days):
        values = {"name": f"n{seq}", "market_cap": seq}
        rows = [
            {"id": f"c{id}", "run_date": jan(day), **values}
            for id in ids
            for day in days
        ]
        return create_table_df(spark, COINS.table, rows).withColumn("seq", F.lit(seq))

    def explain_and_write(df, *args, write=catalog.write_bucketed):
        capsys.readouterr()
        df.explain()
        write(df, *args)

    monkeypatch.setattr(catalog, "write_bucketed", explain_and_write)
    unbucketed = Warehouse(spark, tmp_path / "plain")
    bucketed = Warehouse(spark, tmp_path / "it's bucketed", buckets=3)
    bucketed.create(COINS.table)
    for warehouse in (unbucketed, Warehouse(spark, bucketed.root)):
        warehouse.append(COINS.table, create_coins_df(0, range(40), 1, 2))
        warehouse.add_changes(
            COINS.table,
            build_changes(create_coins_df(9, [25, 70], 2), COINS.table, ["seq"]),
        )
        assert warehouse.upsert(
            COINS.table, create_coins_df(5, range(20, 60), 1, 2, 3), ["seq"]
        ) == MergeCounts(80, 40, 0)

    plan_above_scan, _, plan_from_scan = capsys.readouterr().out.partition("FileScan")
    assert (
        "FullOuter" in plan_above_scan
        and "Exchange" not in plan_above_scan
        and "Bucketed: true" in plan_from_scan
    )
    assert collect_sorted_tuples(bucketed.read(COINS.table)) == collect_sorted_tuples(
        unbucketed.read(COINS.table)
    )
    assert len(bucketed.read(COINS.table).inputFiles()) == 9
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("trendweave_")
    ]


def test_large_appends_and_upserts_use_more_tasks_than_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    def create_coins_df(seq, first_id, *days):
        values = {
            "id": F.md5(F.col("id").cast("string")),
            "name": F.lit(f"n{seq}"),
            "market_cap": F.lit(seq),
        }
        df = session.range(first_id, first_id + 3_000, numPartitions=4).withColumns(
            values | {"seq": F.lit(seq)}
        )
        dated_df = df.withColumn(
            "run_date", F.explode(F.lit([jan(day) for day in days]))
        )
        return conform_to_schema(dated_df, COINS.table, at(9, 0), keep=("seq",))

    def get_write_task_ids(warehouse):
        return {
            re.search(r"/part-(\d+)", path)[1]
            for path in warehouse.read(COINS.table).inputFiles()
        }

    unbucketed = Warehouse(session, tmp_path / "plain")
    bucketed = Warehouse(session, tmp_path / "bucketed", buckets=2)
    for warehouse in (unbucketed, bucketed):
        warehouse.append(COINS.table, create_coins_df(0, 0, 1, 2, 3))
    assert len(get_write_task_ids(bucketed)) > 3 * 2

    for warehouse in (unbucketed, bucketed):
        assert warehouse.upsert(
            COINS.table, create_coins_df(1, 1_000, 1, 2, 3, 4), ["seq"]
        ) == MergeCounts(6_000, 6_000, 0)
    assert len(get_write_task_ids(bucketed)) == 4 * 2

    for warehouse in (unbucketed, bucketed):
        assert warehouse.upsert(
            COINS.table, create_coins_df(2, 0, 5), ["seq"]
        ) == MergeCounts(3_000, 0, 0)
        for day in (1, 6):
            assert (
                warehouse.upsert(
                    COINS.table,
                    create_coins_df(3, 0, day).limit(0),
                    ["seq"],
                    False,
                    [jan(day)],
                )
                == MergeCounts()
            )
    assert collect_sorted_tuples(bucketed.read(COINS.table)) == collect_sorted_tuples(
        unbucketed.read(COINS.table)
    )
    assert not list(tmp_path.glob("bucketed/_drafts/*/*"))
    with pytest.raises(ValueError, match="outside the partitions"):
        bucketed.upsert(
            COINS.table, create_coins_df(4, 0, 1, 2), ["seq"], partitions=[jan(1)]
        )


def save_responses(folder, *request_seqs):
    folder.mkdir(parents=True, exist_ok=True)
    for seq in request_seqs:
        (folder / f"{seq}-{at(2).timestamp():.0f}.json").write_text(
            body(POSTS, post_record(f"p{seq}"))
        )


def test_files_are_ingested_once_with_bounded_batches_and_listings(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(dataset, "_FOLDERS_PER_LISTING", 1)
    responses_folder = tmp_path / "post_payloads.json"
    landing = Dataset(spark, tmp_path)
    save_responses(responses_folder / "landed=1", 1, 2, 3, 4, 5)
    save_responses(responses_folder / "landed=2", 5, 6)
    loader = IncrementalFileLoader(landing, POSTS, warehouse, files_per_batch=2)
    batch_sizes = []
    ingested_seqs = []
    uncommitted_batch = next(loader.batches())
    loader.note_responses(uncommitted_batch)

    assert next(loader.batches()).paths == uncommitted_batch.paths
    for batch in loader.batches():
        batch_sizes.append(len(batch.paths))
        ingested_seqs += collect_sorted_tuples(batch.responses, "request_seq")
        loader.note_responses(batch)
        loader.settle(batch, 1, {})
    assert batch_sizes == [2, 2, 1, 2] and sorted(ingested_seqs) == [
        (seq,) for seq in range(1, 7)
    ]
    assert [listing.count() for listing in landing.listings(POSTS.responses)] == [5, 2]
    assert not list(loader.batches())


def test_run_that_fails_before_ledger_write_is_recorded_on_retry(
    spark, tmp_path, warehouse, monkeypatch
):
    landing = Dataset(spark, write_inputs(tmp_path / "landing"))
    save_responses(tmp_path / "landing" / "post_payloads.json", 1, 2)

    def run_job():
        run_daily(
            landing,
            warehouse,
            at(2, 12),
            suites=[Suite(POSTS.table.name)],
            files_per_batch=1,
        )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(daily_run, "refresh_daily", lambda *_: 1 / 0)
        run_job()
    run_job()
    ledger_df = warehouse.read(RUN_LEDGER).filter("feed = 'posts'")
    assert collect_sorted_tuples(
        ledger_df, "run_number", "responses", "extracted", "inserted", "table_rows"
    ) == [(1, 2, 2, 2, 2)]
    assert collect_sorted_tuples(
        warehouse.table("correlation_analysis"), "analysis_date"
    ) == [(jan(2),)]


def test_retried_partial_merge_reports_same_counts_as_uninterrupted_merge(
    spark, tmp_path, warehouse, monkeypatch
):
    landing, original_move = (
        Dataset(spark, inputs := write_inputs(tmp_path / "landing")),
        FileSystemClient.move,
    )
    payload = body(POSTS, post_record("stored"), post_record("new"))
    append_input_file(
        inputs,
        POSTS.responses,
        [make_response(day, at(day), payload) for day in (1, 2)],
    )
    warehouse.append(
        POSTS.table,
        create_table_df(
            spark,
            POSTS.table,
            [{"id": "stored", "run_date": jan(day)} for day in (1, 2)],
        ),
    )

    def fail_after_first_partition(fs, source, target):
        if POSTS.table.name in target and any(
            part.kind == "whole" for part in warehouse.parts(POSTS.table)
        ):
            raise OSError("the machine went down")
        original_move(fs, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="went down"):
        patched.setattr(FileSystemClient, "move", fail_after_first_partition)
        run_daily(landing, warehouse, at(2, 12), suites=[Suite(POSTS.table.name)])
    assert warehouse.read(POSTS.table).count() == 3
    run_daily(landing, warehouse, at(2, 12), suites=[Suite(POSTS.table.name)])
    ledger_df = warehouse.read(RUN_LEDGER).filter("feed = 'posts'")
    assert collect_sorted_tuples(
        ledger_df, "run_number", "responses", "inserted", "updated", "table_rows"
    ) == [(1, 2, 2, 2, 4)]
