"""Tests for data quality monitors, incident detection and daily profiling."""

import random
import statistics
from fractions import Fraction
from itertools import groupby

import pytest

from tests.building import at, create_table_df, jan, create_df, write_inputs
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.plans.monitoring import watch_freshness, watch_quality
from trendweave.quality import monitors, profiles
from trendweave.queries.entities import approx_author_reach
from trendweave.queries.expected import expected_sql
from trendweave.sources.reports import read_reports
from trendweave.tables import QUALITY_LOG


def test_stale_and_empty_tables_raise_an_alert(spark, warehouse, caplog):
    warehouse.attach(
        POSTS.table.name,
        lambda: create_table_df(spark, POSTS.table, [{"extracted_at": at(9, 11)}, {}]),
    )
    warehouse.attach(
        REPOS.table.name,
        lambda: create_table_df(spark, REPOS.table, [{"extracted_at": at(9, 10.5)}]),
    )
    warehouse.create(COINS.table)
    assert collect_sorted_tuples(
        watch_freshness(warehouse, at(10, 12)),
        "table_name",
        "total_records",
        "hours_old",
        "alert",
    ) == [
        ("crypto_data", 0, None, True),
        ("github_repos", 1, 25.5, True),
        ("reddit_posts", 2, 25, False),
    ]
    assert sorted(caplog.messages) == [
        "crypto_data has never been loaded; the limit is 25 hours",
        "github_repos is 25.5 hours old; the limit is 25 hours",
    ]


def test_freshness_history_counts_rows_loaded_as_of_each_check(spark):
    loads_df = create_df(
        spark,
        [(at(-1),), (at(1, 6),), (at(1, 6.001),), (at(1, 13),), (None,)],
        extracted_at="timestamp",
    )
    result_df = monitors.freshness_history({"t": loads_df}, at(1), at(1, 17))
    assert collect_sorted_tuples(result_df, "checked_at", "total_records", "alert") == [
        (at(1), 1, True),
        (at(1, 6), 2, False),
        (at(1, 12), 3, False),
    ]


@pytest.mark.parametrize(("failures", "alert"), [(5, False), (6, True)])
def test_quality_alert_aggregates_failures_across_tables(
    spark, tmp_path, caplog, failures, alert
):
    entries = [
        (None, "FAIL", at(9)),
        ("t", "fail", at(10)),
        ("t", "FAIL", at(9, -0.001)),
        ("t", "FAIL", None),
    ]
    entries += [("t", "FAIL", at(10))] * (failures - 1)
    log_df = create_table_df(
        spark,
        QUALITY_LOG,
        [
            {"table_name": table, "status": status, "check_timestamp": ts}
            for table, status, ts in entries
        ],
    )
    assert collect_sorted_tuples(watch_quality(log_df, at(10), str(tmp_path))) == [
        (None, 1, None, 1, failures, alert),
        ("t", failures, None, failures - 1, failures, alert),
    ]
    assert len(caplog.messages) == alert
    report_text = "\n".join(
        row.report for row in read_reports(spark, str(tmp_path)).collect()
    )
    assert f"t: {failures - 1} of {failures} checks failed" in report_text


def test_detects_drift_when_passing_metric_deviates_from_history(spark):
    histories = {
        "halved": [99, 101, 100, 98, 102, 50],
        "steady": [0.1] * 6,
        "young": [99, 101, 100, 50],
    }
    entries = [
        {
            "table_name": table,
            "metric_name": "m",
            "status": "PASS",
            "metric_value": value,
            "check_timestamp": at(day),
        }
        for table, values in histories.items()
        for day, value in enumerate(values)
    ]
    drift_df = monitors.detect_metric_drift(
        create_table_df(spark, QUALITY_LOG, entries)
    )
    assert collect_sorted_tuples(
        drift_df, "table_name", "check_date", "usual_value"
    ) == [("halved", jan(5), 100)]


def reference_failure_streaks(entries):
    valid_entries = [
        entry
        for entry in entries
        if None not in entry.values() and entry["status"].isupper()
    ]
    valid_entries.sort(
        key=lambda entry: (entry["table_name"], entry["check_timestamp"], entry["id"])
    )
    for table, history in groupby(valid_entries, lambda entry: entry["table_name"]):
        streaks = [
            list(streak)
            for _, streak in groupby(history, lambda entry: entry["status"] == "FAIL")
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], [{}]], strict=True):
            if streak[0]["status"] == "FAIL":
                time_range = (
                    streak[0]["check_timestamp"],
                    streak[-1]["check_timestamp"],
                )
                yield streak[0]["id"], table, "m", *time_range, len(
                    streak
                ), next_streak[0].get("check_timestamp")


def test_failure_streaks_are_merged_across_partitions(spark):
    rng = random.Random(8)
    failure_rates = {
        "hot": 0.6,
        "nearly always": 0.995,
        "always": 1,
        "never": 0,
        "rare": 0.5,
        None: 0.5,
    }
    entries = [
        {
            "id": id,
            "table_name": table,
            "metric_name": "m",
            "status": (
                "FAIL"
                if rng.random() < failure_rates[table]
                else rng.choice(["PASS", "WARNING", "pass"])
            ),
            "check_timestamp": rng.choice([None, *(at(day) for day in range(9))]),
        }
        for id, table in enumerate(
            rng.choices(list(failure_rates), [30, 40, 20, 8, 1, 1], k=3000)
        )
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = monitors.find_failure_streaks(
        create_table_df(session, QUALITY_LOG, entries)
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_failure_streaks(entries)
    )


def reference_clipped_stats(values):
    inliers, iterations = [Fraction(str(value)) for value in values], 0
    while len(inliers) > 1:
        mean, variance = statistics.mean(inliers), statistics.variance(inliers)
        remaining = [value for value in inliers if (value - mean) ** 2 <= 9 * variance]
        if len(remaining) == len(inliers):
            break
        inliers, iterations = remaining, iterations + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        iterations,
        pytest.approx(float(statistics.mean(inliers))),
        min(inliers),
        max(inliers),
    )


def test_outlier_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(9)
    values_by_day = [
        [5],
        [0.1] * 30,
        [0] * 17 + [-1, 1],
        [900_000] * 17 + [899_999.9999, 900_000.0001],
        [900_000] * 40 + [900_000.0001],
        [0.3] * 200 + [999_999],
        [0] * 20 + [4**power for power in range(7)],
        [round(rng.gauss(0, 2) ** 3, 4) for _ in range(300)],
    ]
    rows = [
        {"run_date": jan(day), "price_change_24h": value}
        for day, values in enumerate(values_by_day)
        for value in values
    ]
    result_df = profiles.clip_outliers(
        create_table_df(spark, COINS.table, [*rows, {"run_date": jan(20)}]),
        "price_change_24h",
    )
    assert collect_sorted_tuples(result_df) == [
        (jan(day), *reference_clipped_stats(values))
        for day, values in enumerate(values_by_day)
    ]


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(10)
    values_by_day = {
        jan(1): [7],
        jan(2): [1, 1, 9],
        jan(3): [int(rng.paretovariate(0.9) * 100) for _ in range(60_000)],
    }
    rows = [
        (day, value)
        for day, values in values_by_day.items()
        for value in [*values, None]
    ] + [(jan(4), None)]
    actual = collect_dicts(
        profiles.daily_percentiles(
            create_df(spark, rows, run_date="date", x="bigint").repartition(6), "x"
        )
    )
    assert {row["run_date"]: row["value_count"] for row in actual} == {
        day: len(v) for day, v in values_by_day.items()
    }
    for row in actual:
        sorted_values = sorted(values_by_day[row["run_date"]])
        for name, quantile in profiles.PERCENTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted_values, start=1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(sorted_values)) for rank in ranks)
                <= 0.005 * len(sorted_values) + 1
            )


def test_approx_author_reach_is_close_to_exact_distinct_count(spark, tmp_path):
    rng = random.Random(11)
    authors = [None, "[deleted]", "", "Case", "case"] * 300 + [
        f"user{n}" for n in range(30_000)
    ]
    days = rng.choices([1, 2, 8, 9, 31, 32], [5, 100, 3000, 5000, 20_000, 1], k=40_000)
    posts = [
        {"run_date": jan(day), "title": "ai", "author": rng.choice(authors)}
        for day in days
    ]
    folder = write_inputs(
        tmp_path,
        reddit_posts=[*posts, {"run_date": jan(90), "title": "no", "author": "x"}],
    )

    exact_rows = run_sql(expected_sql("exact_author_reach"), folder)
    expected_by_key = {
        (row["run_date"], row["lookback_days"]): row for row in exact_rows
    }
    for row in collect_dicts(approx_author_reach(spark, str(folder))):
        expected = expected_by_key.pop((row["run_date"], row["lookback_days"]))
        assert row["post_rows"] == expected["post_rows"]
        assert row["approx_authors"] == pytest.approx(expected["authors"], rel=0.05)
    assert not expected_by_key
