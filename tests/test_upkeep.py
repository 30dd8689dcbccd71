"""Tests for warehouse publishing, maintenance, repair, retries and user-defined functions."""

import json
import shutil
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    body,
    coin_record,
    create_table_df,
    jan,
    append_input_file,
    post_record,
    make_response,
    write_inputs,
)
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from trendweave.cli import main
from trendweave.feeds import COINS, FEEDS, POSTS, REPOS
from trendweave.operators.merge import build_changes
from trendweave.plans import load
from trendweave.plans.census import profile_snapshots
from trendweave.plans.extract import stage_extracts
from trendweave.plans.maintenance import run_maintenance
from trendweave.plans.repair import repair
from trendweave.plans.retry import retry_rejected
from trendweave.quality.checks import BusinessRule, SqlCheck
from trendweave.quality.suites import Suite, load_suites, run_suite
from trendweave.queries import upkeep
from trendweave.queries.expected import expected_sql
from trendweave.queries.overlay import build_history_warehouse
from trendweave.sources.dataset import Dataset
from trendweave.sources.files import FileSystemClient
from trendweave.sources.quarantine import (
    response_quarantine_table,
    row_quarantine_table,
)
from trendweave.sources.user_functions import UserFunction
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, QUALITY_LOG, Table


def coins(spark, seq, *keys):
    rows = [
        {"id": id, "run_date": jan(day), "name": f"n{seq}", "market_cap": seq}
        for id, day in keys
    ]
    return create_table_df(spark, COINS.table, rows).withColumn("seq", F.lit(seq))


def append_coin_changes(warehouse, batch_df):
    warehouse.add_changes(COINS.table, build_changes(batch_df, COINS.table, ["seq"]))


def collect_coin_values(df):
    return collect_sorted_tuples(
        df, "id", F.day("run_date").alias("day"), "name", "market_cap"
    )


def test_published_tables_reflect_each_load_atomically(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path / "it's mine")
    database = f"d{uuid.uuid4().hex}"
    reader = spark.newSession()
    warehouse.append(COINS.table, coins(spark, 0, ("a", 1), ("a", 2)))
    assert main(["publish-names", database, "--warehouse", warehouse.root], spark) == 0
    pre_upsert_df = reader.table(f"{database}.crypto_data")
    mid_upsert_reads = []
    original_move = FileSystemClient.move

    def read_published():
        return collect_coin_values(reader.sql(f"SELECT * FROM {database}.crypto_data"))

    with monkeypatch.context() as patched:
        patched.setattr(
            FileSystemClient,
            "move",
            lambda *args: (
                original_move(*args),
                mid_upsert_reads.append(read_published()),
            ),
        )
        warehouse.upsert(
            COINS.table, coins(spark, 5, ("a", 2), ("b", 2), ("a", 3)), ["seq"]
        )
    assert [*mid_upsert_reads, collect_coin_values(pre_upsert_df)] == [
        [("a", 1, "n0", 0), ("a", 2, "n0", 0)]
    ] * 3
    assert read_published() == [
        ("a", 1, "n0", 0),
        ("a", 2, "n0", 5),
        ("a", 3, "n5", 5),
        ("b", 2, "n5", 5),
    ]

    append_coin_changes(warehouse, coins(spark, 9, ("a", 1), ("c", 4)))
    append_coin_changes(warehouse, coins(spark, 2, ("b", 2), ("c", 4)))
    expected = [
        ("a", 1, "n0", 9),
        ("a", 2, "n0", 5),
        ("a", 3, "n5", 5),
        ("b", 2, "n2", 5),
        ("c", 4, "n2", 9),
    ]
    assert (
        read_published() == collect_coin_values(warehouse.read(COINS.table)) == expected
    )
    run_maintenance(warehouse, timedelta(0))
    warehouse.publish(database)
    assert read_published() == expected

    for count, ts in enumerate((at(1), at(1), None), 1):
        warehouse.append(
            QUALITY_LOG,
            create_table_df(spark, QUALITY_LOG, [{"id": count, "check_timestamp": ts}]),
        )
        assert reader.table(f"{database}.data_quality_metrics").count() == count
    assert (
        dict(reader.table(f"{database}.correlation_analysis").dtypes) == DAILY.columns
    )
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, tmp_path / "other").publish(database)


def test_maintenance_deletes_own_obsolete_files_and_only_reports_unowned_ones(
    spark, warehouse
):
    warehouse.append(COINS.table, coins(spark, 0, ("a", 1), ("a", 2)))
    warehouse.upsert(COINS.table, coins(spark, 5, ("a", 1)), ["seq"])
    append_coin_changes(warehouse, coins(spark, 7, ("a", 1)))
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.upsert(
            COINS.table, coins(spark, 8, ("stray", 9)), ["seq"], partitions=[jan(1)]
        )
    (appended_dir,) = Path(warehouse.root).glob(f"*/run_date={jan(1)}/*-added")
    unowned_dirs = [
        appended_dir.with_name("stored_part=1-added"),
        Path(warehouse.root, "_drafts", "crypto_data", "dead"),
    ]
    for folder in unowned_dirs:
        shutil.copytree(appended_dir, folder)

    assert (
        run_maintenance(warehouse, timedelta(hours=1)).bytes_freed > 0
        and warehouse.row_versions(COINS.table).count() == 6
    )
    first_run, second_run = (run_maintenance(warehouse, timedelta(0)) for _ in range(2))
    assert (
        first_run.bytes_freed > 0 == second_run.bytes_freed
        and warehouse.row_versions(COINS.table).count() == 3
    )
    assert second_run.left == [f"file:{folder}" for folder in unowned_dirs] and all(
        map(Path.exists, unowned_dirs)
    )
    assert (
        max(Path(warehouse.root).glob("_expired/*.txt")).read_text().splitlines()
        == second_run.left
    )

    Warehouse(spark, warehouse.root, keep_replaced=timedelta(0)).upsert(
        COINS.table, coins(spark, 6, ("a", 1)), ["seq"]
    )
    unowned_row, *current_rows = collect_coin_values(
        warehouse.row_versions(COINS.table)
    )
    assert unowned_row == ("a", 1, "n0", 0) and current_rows == [
        ("a", 1, "n0", 7),
        ("a", 2, "n0", 0),
    ]


def test_maintenance_retains_one_version_per_merged_row(spark, data_root):
    daily_stats = collect_dicts(upkeep.maintain_warehouse(spark, data_root / "sf0.001"))
    extra_versions_before = [
        row.pop("stored_before") - row["row_count"] for row in daily_stats
    ]
    expected = run_sql(expected_sql("daily_etl_restart"), data_root / "sf0.001")
    assert_same_rows(
        daily_stats,
        [row | {"stored_after": row.pop("distinct_ids")} for row in expected],
    )
    assert min(extra_versions_before) == 0 < max(extra_versions_before)


def test_interrupted_repair_reruns_without_data_loss_or_quarantine_duplicates(
    spark, warehouse, monkeypatch
):
    valid_rows = [
        {
            "id": id,
            "run_date": jan(3),
            "stars": 1,
            "ai_related": True,
            "extracted_at": at(3),
        }
        for id in range(5)
    ]
    invalid_rows = [
        valid_rows[0] | {"run_date": jan(1), "stars": -1, "created_at": at(9)},
        {"id": 1, "run_date": jan(2), "stars": -2},
    ]
    warehouse.append(
        REPOS.table,
        create_table_df(
            spark,
            REPOS.table,
            [*valid_rows, *invalid_rows, {"id": 2, "run_date": jan(2)}],
        ),
    )
    load.refresh_daily(warehouse, at(3))
    unaffected_parts = warehouse.parts(REPOS.table, [jan(3)])
    suites = load_suites()[1:2]

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Warehouse, "rewrite", lambda *_: 1 / 0)
        repair(warehouse, at(3, 1), suites)
    result = repair(warehouse, at(3, 1), suites)

    assert len(result.before.failures) == 2 and result.after.passed
    assert collect_sorted_tuples(
        warehouse.read(row_quarantine_table(REPOS)), "stars", "broken_rules"
    ) == [
        (-2, ["stars_non_negative"]),
        (-1, ["stars_non_negative", "no_future_repos"]),
    ]
    assert (
        warehouse.read(REPOS.table).count() == 6
        and warehouse.parts(REPOS.table, [jan(3)]) == unaffected_parts
    )
    daily_rows = collect_sorted_tuples(
        warehouse.read(DAILY), "analysis_date", REPOS.count_column, REPOS.mean_column
    )
    assert daily_rows == [(jan(1), 0, None), (jan(2), 0, None), (jan(3), 5, 1)]


def rename_key(record, key="subreddit", alias="community"):
    return {alias if name == key else name: value for name, value in record.items()}


SCHEMA_DRIFT_RESPONSES = [
    make_response(
        1,
        at(2),
        body(POSTS, rename_key(post_record("a", title="good AI", subreddit="x"))),
    ),
    make_response(2, at(2), body(POSTS, post_record("a", title="second", score=20))),
    make_response(
        3, at(3), body(POSTS, rename_key(post_record("b", title="AI", score=3)))
    ),
    make_response(
        4, at(3), body(POSTS, rename_key(post_record("c"), "subreddit", "Community"))
    ),
    make_response(5, at(4), "{"),
]


def test_retry_merges_responses_in_original_order_and_removes_them_from_quarantine(
    spark, warehouse, tmp_path
):
    quotes = rename_key(
        coin_record("c", total_volume=4), "total_volume", "Total_Volume"
    ), coin_record("d", Total_Volume=9)
    quotes += (coin_record("e", total_volume=None, Total_Volume=9),)
    landing_dir = write_inputs(tmp_path, post_payloads=SCHEMA_DRIFT_RESPONSES)
    append_input_file(
        landing_dir, COINS.responses, [make_response(1, at(2), body(COINS, *quotes))]
    )
    load.load_snapshots(Dataset(spark, landing_dir), warehouse, [POSTS, COINS])
    aliases = {
        "posts": {"subreddit": "community"},
        "coins": {"total_volume": "Total_Volume"},
    }
    (tmp_path / "aliases.json").write_text(json.dumps(aliases))
    assert (
        main(
            [
                "retry",
                "--warehouse",
                warehouse.root,
                "--aliases",
                str(tmp_path / "aliases.json"),
            ],
            spark,
        )
        == 0
    )
    assert retry_rejected(warehouse, aliases, at(5)).isEmpty()

    posts = collect_sorted_tuples(
        warehouse.read(POSTS.table), "id", "title", "subreddit", "score", "ai_related"
    )
    assert posts == [("a", "good AI", "x", 20, False), ("b", "AI", "forum", 3, True)]
    assert collect_sorted_tuples(warehouse.read(COINS.table), "id", "volume_24h") == [
        ("c", 4),
        ("d", 1),
        ("e", None),
    ]
    still_rejected = collect_sorted_tuples(
        warehouse.read(response_quarantine_table(POSTS)), "request_seq", "reason"
    )
    assert still_rejected == [(4, "missing_key"), (5, "unparsable")]
    assert collect_sorted_tuples(
        warehouse.read(DAILY), "analysis_date", POSTS.count_column
    ) == [(jan(2), 0), (jan(3), 1)]
    with pytest.raises(ValueError, match="no key called forum"):
        retry_rejected(warehouse, {"posts": {"forum": "community"}}, at(5))


def test_retry_reports_recovery_counts_per_date(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        reddit_posts=[
            {"id": "z", "run_date": jan(day), "score": 100} for day in (1, 3)
        ],
    )
    for feed in FEEDS:
        drift_table = Table(f"{feed.responses.name}_drift", feed.responses.columns)
        append_input_file(
            inputs, drift_table, SCHEMA_DRIFT_RESPONSES * 2 if feed is POSTS else []
        )
    assert collect_sorted_tuples(upkeep.replay_rejected_responses(spark, inputs)) == [
        ("posts", jan(2), 1, 1, 1, 1, 0, 20),
        ("posts", jan(3), 2, 1, 1, 2, 1, 103),
        ("posts", jan(4), 1, 0, 0, 0, 0, None),
    ]


def test_retry_matches_direct_load_with_aliases_on_sample_data(spark, data_root):
    dataset = Dataset(spark, data_root / "sf0.01")
    retry_stats = collect_dicts(upkeep.replay_rejected_responses(spark, dataset.folder))
    reference_warehouse = build_history_warehouse(dataset)
    for feed in FEEDS:
        drift_df = dataset.read(
            Table(f"{feed.responses.name}_drift", feed.responses.columns)
        )
        load.load_responses(
            drift_df,
            feed.with_aliases(upkeep.KEY_ALIASES[feed.name]),
            dataset,
            reference_warehouse,
        )
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            profile_snapshots(reference_warehouse).drop("distinct_ids")
        )
    }
    for feed in FEEDS:
        feed_stats = [row for row in retry_stats if row["feed"] == feed.name]
        assert (
            0
            < sum(row["recovered"] for row in feed_stats)
            < sum(row["rejected"] for row in feed_stats)
        )
        for row in feed_stats:
            expected = profiles.get((feed.table.name, row["run_date"]), (0, 0, None))
            assert (
                row["rows_after"],
                row["flagged_count"],
                row["measure_sum"],
            ) == expected


def test_stale_record_does_not_overwrite_newer_one_after_staged_load(
    spark, warehouse, tmp_path
):
    def create_landing_dataset(seq, id, score):
        responses = [
            make_response(seq, at(2), body(POSTS, post_record(id, score=score)))
        ]
        return Dataset(
            spark, write_inputs(tmp_path / str(seq), post_payloads=responses)
        )

    load.load_snapshots(create_landing_dataset(9, "a", 900), warehouse, [POSTS])
    stage_extracts(create_landing_dataset(5, "b", 500), tmp_path / "staging")
    load.load_staged(tmp_path / "staging", warehouse)
    load.load_snapshots(create_landing_dataset(1, "a", 100), warehouse, [POSTS])
    assert collect_sorted_tuples(warehouse.read(POSTS.table), "id", "score") == [
        ("a", 900),
        ("b", 500),
    ]


def test_sql_udfs_persist_and_resolve_in_queries_rules_and_checks(spark, warehouse):
    warehouse.append(COINS.table, coins(spark, 3, ("a", 1), ("b", 2)))
    caps_sql = (
        "SELECT id, doubled(market_cap) AS cap FROM crypto_data WHERE run_date >= since"
    )
    functions = UserFunction("caps", "TABLE", caps_sql, "since DATE"), UserFunction(
        "doubled", "LONG", "2 * n", "n LONG"
    )
    Warehouse(spark, warehouse.root).define(functions)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        warehouse.define([UserFunction("doubled", "LONG", "2 * typo", "n LONG")])

    assert collect_sorted_tuples(
        warehouse.sql("SELECT * FROM CAPS(:day)", {"day": jan(2)})
    ) == [("b", 6)]
    rule = BusinessRule("r", forbids="doubled(market_cap) > 5")
    check = SqlCheck("c", query="SELECT sum(cap) FROM caps(:today)")
    results_df = run_suite(warehouse, Suite(COINS.table.name, (rule, check)), at(1))
    assert collect_sorted_tuples(results_df, "check_name", "status", "metric_value")[
        :2
    ] == [
        ("business_rule_r", "FAIL", 0),
        ("sql_check_c", "PASS", 12),
    ]
    assert not spark.catalog.functionExists("doubled")


def test_sql_udf_query_groups_flagged_posts_by_url_host(spark, tmp_path):
    rows = [
        ("a", 1, "AI", "http://old.example", 1),
        ("a", 2, "AI", "HTTPS://Site.example:8080/x", 2**31 - 1),
        ("b", 2, "AI", "http://site.example?q", None),
        ("c", 1, "AI", "http://gone.example", 1),
        ("c", 2, "no longer", "http://gone.example", 1),
        ("d", 2, "AI", " http://site.example", 5),
        ("e", 31, "AI", "http://later.example", 1),
    ]
    posts = [
        {
            "id": id,
            "run_date": jan(day),
            "title": title,
            "url": url,
            "score": score,
            "num_comments": 1,
        }
        for id, day, title, url, score in rows
    ]
    assert collect_sorted_tuples(
        upkeep.sql_user_functions(spark, write_inputs(tmp_path, reddit_posts=posts))
    ) == [
        (None, 1, 6, "FAIL", "PASS"),
        ("site.example", 2, 2**31 + 1, "FAIL", "PASS"),
    ]
