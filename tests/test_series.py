"""Tests for daily time series: metrics, correlations, trends, labels and report text."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, create_table_df, jan, create_df
from tests.comparing import collect_dicts, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators import daily, insights, series
from trendweave.tables import DAILY, conform_to_schema

COUNT_COLUMN_TYPES = dict.fromkeys(
    (POSTS.count_column, REPOS.count_column, COINS.count_column), "bigint"
)
ROWS_WITH_DATE_GAP = [(5, 10, 5, 3), (6, 20, 9, 3), (7, 30, 16, 3), (10, 40, 18, 3)]


def counts(spark, rows):
    return create_df(
        spark,
        [(jan(day), *rest) for day, *rest in rows],
        analysis_date="date",
        **COUNT_COLUMN_TYPES,
    )


def test_daily_metrics_include_dates_present_in_any_feed(spark):
    price_changes = [(True, 1), (True, 0), (True, 0), (True, None), (False, 900)]
    coins = [
        {"run_date": jan(2), "ai_related": flagged, "price_change_24h": change}
        for flagged, change in price_changes
    ]
    snapshots = {
        POSTS: create_table_df(
            spark,
            POSTS.table,
            [{"run_date": jan(1), "ai_related": False, "sentiment_score": 1.0}],
        ),
        REPOS: create_table_df(
            spark, REPOS.table, [{"run_date": jan(2), "ai_related": True}]
        ),
        COINS: create_table_df(spark, COINS.table, coins),
    }
    assert collect_sorted_tuples(daily.daily_metrics(snapshots)) == [
        (jan(1), 0, 0, 0, None, None, None),
        (jan(2), 0, 1, 4, None, None, 1 / 3),
    ]


def test_correlation_report_handles_date_gap_and_constant_series(spark):
    (result,) = collect_dicts(
        insights.correlation_report(counts(spark, ROWS_WITH_DATE_GAP), jan(10))
    )
    report_text = result.pop("report")
    assert list(result.values()) == [
        *("ok", 4, pytest.approx(0.980723, abs=1e-6), None, None),
        *(
            pytest.approx(10),
            pytest.approx(4.6),
            0.0,
            "Increasing",
            "Increasing",
            "Decreasing",
            ["strong_positive"],
        ),
    ]
    assert all(
        substring in report_text
        for substring in ("2024-01-10", "0.981", "missing", "+4.60", "strong_positive")
    )


@pytest.mark.parametrize("days", [0, 2])
def test_correlation_report_returns_nulls_for_insufficient_data(spark, days):
    report_df = insights.correlation_report(
        counts(spark, ROWS_WITH_DATE_GAP[:days]), jan(10)
    )
    assert collect_sorted_tuples(report_df) == [
        ("Insufficient data", days, *[None] * 11)
    ]


def test_trend_slopes_can_use_calendar_days(spark):
    trends = {"posts": POSTS.count_column, "repos": REPOS.count_column}
    result_df = series.correlations_and_trends(
        counts(spark, ROWS_WITH_DATE_GAP), {}, trends, calendar=True
    )
    assert tuple(result_df.first()) == pytest.approx((4, 40 / 7, 2.5))


def test_missing_dates_do_not_distort_feed_trend(spark):
    posts = [
        {"run_date": jan(day), "ai_related": True}
        for day in (1, 2, 6)
        for _ in range(2 * day)
    ]
    snapshots = {
        POSTS: create_table_df(spark, POSTS.table, posts),
        REPOS: create_table_df(spark, REPOS.table, [{"run_date": jan(4)}]),
    }
    assert collect_sorted_tuples(daily.feed_trends(snapshots)) == [
        ("posts", 3, 6, pytest.approx(2)),
        ("repos", 1, 0, None),
    ]


def test_rolling_correlations_match_numpy_over_31_day_window(spark):
    rng = random.Random(6)
    rows = [
        (day, rng.randrange(99), rng.randrange(10**9), 7)
        for day in range(70)
        if day % 9
    ]
    for actual in collect_dicts(daily.with_feed_correlations(counts(spark, rows))):
        window = np.array(
            [
                row
                for row in rows
                if 0 <= (actual["analysis_date"] - jan(row[0])).days <= 30
            ]
        )
        expected = (
            Decimal(f"{np.corrcoef(window[:, 1], window[:, 2])[0, 1]:.4f}")
            if len(window) >= 3
            else None
        )
        assert (actual["data_points"], actual["reddit_github_correlation"]) == (
            len(window),
            expected,
        )
        assert (actual[POSTS.count_column], actual["reddit_crypto_correlation"]) == (
            window[-1, 1],
            None,
        )


def test_lagged_correlations_detect_shifted_series(spark):
    rng = random.Random(7)
    post_counts = [rng.randrange(50) for _ in range(30)]
    rows = [
        (day, post_counts[day], 2 * post_counts[day - 3], 1)
        for day in range(3, 30)
        if day != 12
    ]
    results = {
        (pair, lag): rest
        for pair, lag, *rest in daily.lagged_correlations(counts(spark, rows)).collect()
    }
    assert len(results) == 45
    assert results["posts_repos", 3] == [22, pytest.approx(1)]
    assert abs(results["posts_repos", -3][1]) < 0.6
    assert results["posts_coins", 0] == [26, None]


def test_weekly_trends_start_on_monday_and_sort_descending(spark):
    weekly_df = daily.weekly_trends(
        daily.with_feed_correlations(counts(spark, ROWS_WITH_DATE_GAP))
    )
    assert [tuple(row)[:4] for row in weekly_df.collect()] == [
        (jan(8), 40, 18, 3),
        (jan(1), 20, 10, 3),
    ]


def test_correlation_label_thresholds_are_exclusive(spark):
    expected = {
        (0.5, 0.3, 0.4): ["weak"],
        (0.5000000000000001, None, None): ["weak"],
        (-0.5, -0.9, -0.9): ["weak"],
        (None, None, None): ["weak"],
        (-0.5001, None, 0.4001): ["strong_negative", "moderate_dev_market"],
        (0.6, 0.31, 0.5): [
            "strong_positive",
            "moderate_social_market",
            "moderate_dev_market",
        ],
    }
    df = create_df(spark, list(expected), **dict.fromkeys(daily.FEED_PAIRS, "double"))
    assert {
        row[:3]: row[3]
        for row in df.select("*", insights.correlation_labels()).collect()
    } == expected


def test_sentiment_label_thresholds_are_exclusive(spark):
    expected = {
        (0.1, 0.01): ["neutral"],
        (-0.11, -0.011): ["negative", "declining"],
        (0.2, 0.5): ["positive", "improving"],
        (0.21, 0.001): ["positive", "momentum"],
        (0.9, 0.0): ["positive"],
    }
    df = create_df(spark, list(expected), level="double", slope="double")
    labelled_df = df.select(
        "*", insights.sentiment_labels(F.col("level"), F.col("slope"))
    )
    assert {row[:2]: row[2] for row in labelled_df.collect()} == expected


def test_sentiment_report_weights_each_day_of_trailing_week_equally(spark):
    scores = [
        (at(2, 23.9), -1),
        (at(3), 0.0),
        (at(3, 23), 0.2),
        (at(4), 0.2),
        (at(5), None),
        (at(10, 12), 0.6),
    ]
    scores += [(at(10, 12.1), -1), (None, -1)]
    rows = [
        {"extracted_at": ts, "sentiment_score": score, "ai_related": score == 0.2}
        for ts, score in scores
    ]
    posts_df = create_table_df(spark, POSTS.table, rows)

    (result,) = collect_dicts(
        insights.sentiment_report(daily.daily_sentiment(posts_df, at(10, 12)), jan(10))
    )
    report_text = result.pop("report")
    assert result.pop("insights") == ["positive", "improving", "momentum"]
    assert list(result.values()) == pytest.approx([3, 0.3, 0.25, "Improving", 2, 4 / 3])
    assert all(
        substring in report_text
        for substring in ("0.300", "+0.2500", "1.3", "momentum")
    )
    assert collect_sorted_tuples(
        daily.daily_sentiment(posts_df, at(10, 12), flagged_only=True), "date"
    ) == [(jan(3),), (jan(4),)]
    assert insights.sentiment_report(
        daily.daily_sentiment(posts_df, at(17)), jan(17)
    ).isEmpty()


def test_daily_report_uses_latest_row_for_report_date(spark):
    latest_df = conform_to_schema(
        daily.with_feed_correlations(counts(spark, ROWS_WITH_DATE_GAP)),
        DAILY,
        at(10, 6),
    )
    stale_df = conform_to_schema(counts(spark, [(10, 1, 1, 1)]), DAILY, at(10, 1))
    (result,) = collect_dicts(insights.daily_report(stale_df.union(latest_df), jan(10)))
    assert result[POSTS.count_column] == 40
    assert all(
        substring in result["report"]
        for substring in ("2024-01-10", "40", "0.98\n", "missing")
    )
    assert insights.daily_report(latest_df, jan(9)).isEmpty()
