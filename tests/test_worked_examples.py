"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import timedelta

import pytest
from pytest import approx

from tests.building import (
    at,
    body,
    coin_record,
    jan,
    post_record,
    repo_record,
    make_response,
    write_inputs,
)
from tests.comparing import collect_dicts, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.queries import catalog

ONE_MICROSECOND = timedelta(microseconds=1)

RESPONSES = {
    "post_payloads": [
        make_response(3, at(1, 6), body(POSTS, post_record("a", title="great AI"))),
        make_response(
            2,
            at(1, 6) - ONE_MICROSECOND,
            body(
                POSTS, post_record("b", title="bad"), post_record("c", subreddit=None)
            ),
        ),
        *[
            make_response(
                1,
                at(1),
                body(
                    POSTS,
                    post_record("a", title="ok AI"),
                    post_record("b", title="good AI"),
                ),
            )
        ]
        * 2,
    ],
    "repo_payloads": [
        make_response(
            1,
            at(1),
            body(
                REPOS,
                *(
                    repo_record(1, name="nlp", stargazers_count=stars)
                    for stars in (10, 30)
                ),
            ),
        ),
        make_response(
            2,
            at(1),
            body(
                REPOS, repo_record(2, name="nlp", stargazers_count=None), repo_record(3)
            ),
        ),
    ],
    "coin_payloads": [
        make_response(
            1,
            at(3),
            body(
                COINS,
                coin_record(
                    "bot", current_price=4e-9, price_change_percentage_24h=1000
                ),
            ),
        ),
        *[
            make_response(
                2,
                at(3),
                body(
                    COINS,
                    coin_record(
                        "x", current_price=None, price_change_percentage_24h=-1001
                    ),
                ),
            )
        ]
        * 2,
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: catalog()[query](
        spark, str(write_inputs(tmp_path, **tables))
    )


def rows(columns, *values):
    """Build snapshot rows from tuples of id, day in January and values for the named columns."""
    names = ["id", "run_date", *columns.split()]
    return [
        dict(zip(names, (id, jan(day), *rest), strict=True))
        for id, day, *rest in values
    ]


def make_daily_rows(counts_by_day, make_id=str, **columns):
    return [
        {"id": make_id(n), "run_date": jan(day), **columns}
        for day, k in counts_by_day.items()
        for n in range(k)
    ]


def test_weekday_seasonality_counts_loaded_days_only(ask):
    posts = make_daily_rows({1: 4, 15: 2}, title="AI") + make_daily_rows({7: 1})
    assert collect_sorted_tuples(
        ask(
            "weekday_seasonality",
            reddit_posts=posts,
            crypto_data=make_daily_rows({2: 1}),
        )
    ) == [
        ("coins", 2, 1, 0, None),
        ("posts", 1, 2, 3, 1.5),
        ("posts", 7, 1, 0, 0),
    ]


def test_sentiment_impact_lags_by_calendar_day(ask):
    posts = rows("title", ("a", 1, "bad AI"), ("a", 2, "AI"), ("a", 3, "good AI"))
    repos = rows("name stars", (1, 2, "nlp", 10), (1, 3, "nlp", 20), (1, 4, "nlp", 30))
    result_df = ask("sentiment_impact", reddit_posts=posts, github_repos=repos).filter(
        "measure LIKE '%github%'"
    )
    assert collect_sorted_tuples(
        result_df, "measure", "lag_days", "data_points", "correlation", "slope"
    ) == [
        ("avg_github_stars", 0, 2, None, None),
        ("avg_github_stars", 1, 3, approx(1), approx(20)),
        ("github_ai_repos_count", 0, 3, approx(0.75**0.5), approx(1)),
        ("github_ai_repos_count", 1, 3, None, None),
    ]


def test_community_trends_use_calendar_days_and_treat_sentiment_at_threshold_as_neutral(
    ask,
):
    rising = [
        ("a", 22, "up", "great AI"),
        ("a", 23, "up", "AI"),
        ("a", 28, "up", "good AI"),
        ("b", 28, "up", "bad"),
    ]
    flat = [
        (id, day, name, "good ok ok ok ok AI")
        for id, name in (("c", "flat"), ("d", None))
        for day in (29, 30)
    ]
    posts = rows("subreddit title", *rising, *flat, ("e", 30, "once", "AI"))
    assert collect_sorted_tuples(
        ask("community_sentiment_trends", reddit_posts=posts)
    ) == [
        ("flat", 2, 2, 0.1, 0, "neutral", "steady"),
        ("up", 2, 2, 0.25, approx(0.1), "positive", "improving"),
    ]


def test_topic_correlations_start_on_december_31_and_are_null_for_constant_counts(ask):
    result_df = ask(
        "topic_correlations",
        topic_keywords=[
            {"topic": "t", "feed": feed, "keyword": "X"} for feed in ("posts", "repos")
        ],
        reddit_posts=make_daily_rows({-1: 9, 0: 1, 1: 2, 30: 3}, title="x"),
        github_repos=make_daily_rows({0: 4, 1: 2}, int, name="x"),
    )
    assert collect_sorted_tuples(result_df) == [
        ("t", 3, approx(-1), None, None, approx(1), approx(-2), 0)
    ]


def test_sentiment_insights_look_back_seven_days(ask):
    titles = {1: "ok", 2: "good", 9: "bad bad bad great", 20: "good"}
    posts = rows(
        "title extracted_at",
        *(("a", day, title, at(day)) for day, title in titles.items()),
    )
    assert collect_sorted_tuples(
        ask("sentiment_insights", reddit_posts=posts + rows("title", ("b", 1, "bad")))
    ) == [
        (jan(2), 2, 0.25, 0.5, ["positive", "improving", "momentum"]),
        (jan(9), 2, 0.15625, -0.6875, ["positive", "declining"]),
    ]


def test_language_popularity_counts_all_flagged_snapshots_and_breaks_ties_by_name(ask):
    flagged = [
        (1, 1, "go", 1),
        (1, 2, "go", 4),
        (2, 1, "go", None),
        (3, 1, "Go", None),
        (4, 1, "", 7),
        (5, 1, None, 9),
    ]
    repos = [row | {"name": "nlp"} for row in rows("language stars", *flagged)] + rows(
        "language", (6, 1, "C")
    )
    actual = ask("language_popularity", github_repos=repos).collect()
    assert actual == [("go", 3, 2.5, 5), ("", 1, 7, 7), ("Go", 1, None, None)]


def test_coins_by_rank_breaks_ties_by_key_and_sorts_nulls_last(ask):
    ranks = [
        ("bot", 1, None),
        ("bot", 2, 5),
        ("ai", 3, 5),
        ("ai", 2, 5),
        ("x", 1, 1),
        ("ai", 9, 2),
    ]
    actual = ask("coins_by_rank", crypto_data=rows("market_cap_rank", *ranks)).collect()
    assert [(row.id, row.run_date.day) for row in actual] == [
        ("ai", 9),
        ("ai", 2),
        ("ai", 3),
        ("bot", 2),
        ("bot", 1),
    ]


def test_trending_posts_filter_by_load_time_and_sort_null_scores_first(ask):
    loaded = [
        ("early", 30, at(30) - ONE_MICROSECOND, 99),
        ("late", 30, at(31), 99),
        ("never", 30, None, 99),
    ]
    loaded += [(f"p{n}", 30, at(31) - ONE_MICROSECOND, 1) for n in range(10)] + [
        ("z", 5, at(30), None)
    ]
    posts = [
        row | {"title": "not very great AI"}
        for row in rows("extracted_at score", *loaded)
    ]
    actual = collect_sorted_tuples(
        ask("trending_posts_today", reddit_posts=posts), "position", "id", "sentiment"
    )
    assert actual == [(1, "z", -0.563), *((n + 2, f"p{n}", -0.563) for n in range(9))]


def test_latest_quality_metrics_sort_null_timestamps_first_and_break_ties_by_id(ask):
    log = [{"id": id, "check_timestamp": at(id // 2)} for id in range(12)] + [
        {"id": 99}
    ]
    actual = collect_sorted_tuples(
        ask("latest_quality_metrics", data_quality_metrics=log), "position", "id"
    )
    assert [id for _, id in actual] == [99, 10, 11, 8, 9, 6, 7, 4, 5, 2]


def test_warehouse_setup_reports_non_null_counts_per_column(ask):
    profile_df = ask(
        "warehouse_setup", reddit_posts=rows("title", ("a", 1, ""), ("b", 1, None))
    )
    assert collect_sorted_tuples(
        profile_df.filter("column_name IN ('title', 'sentiment_score', 'topics')")
    ) == [
        ("github_repos", "topics", "array<string>", 0, 0),
        ("reddit_posts", "sentiment_score", "double", 2, 2),
        ("reddit_posts", "title", "string", 2, 1),
    ]


def test_load_is_late_at_or_after_next_midnight(ask):
    loads = [
        ("a", 1, at(2) - ONE_MICROSECOND),
        ("b", 1, at(2)),
        ("c", 1, at(4)),
        ("d", 1, None),
        ("a", 2, None),
    ]
    assert collect_sorted_tuples(
        ask("load_delays", reddit_posts=rows("extracted_at", *loads))
    ) == [
        ("reddit_posts", jan(1), 4, 2, 1, 3),
        ("reddit_posts", jan(2), 1, 0, 1, None),
    ]


def test_only_nulls_make_a_row_incomplete(ask):
    blank = dict.fromkeys(("title", "selftext", "subreddit", "author", "url"), "") | {
        "score": 0,
        "num_comments": 0,
    }
    complete_row = blank | {
        "id": "a",
        "run_date": jan(1),
        "created_utc": at(1),
        "extracted_at": at(1),
    }
    result_df = ask(
        "filter_nulls",
        reddit_posts=[
            complete_row,
            complete_row | {"id": "b", "url": None, "score": None},
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        ("reddit_posts", "b", jan(1), ["score", "url"])
    ]


def test_value_comparison_uses_null_safe_equality_on_shared_keys(ask):
    current = rows("stars", (1, 1, 5), (2, 1, None), (3, 1, 5), (4, 1, 5), (5, 1, 5))
    previous = rows(
        "stars",
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, None),
        (3, 1, None),
        (4, 1, 5),
        (4, 1, 6),
        (6, 1, 0),
    )
    result_df = ask(
        "dq_compare_values", github_repos=current, github_repos_previous=previous
    )
    assert collect_sorted_tuples(
        result_df.filter("column_name IN ('stars', 'forks')")
    ) == [("forks", 4, 0), ("stars", 4, 2)]


def test_extract_summary_counts_all_post_records_and_only_latest_repo_records(ask):
    assert collect_sorted_tuples(ask("summarize_extracts", **RESPONSES)) == [
        (jan(1), 5, 3, 0, 3, 2, 0, approx(1.25 / 3), 30, None),
        (jan(3), 0, 0, 2, 0, 0, 1, None, None, 1000),
    ]


def test_streaming_metrics_use_latest_record_so_updates_can_clear_flags(ask):
    actual = collect_sorted_tuples(ask("stream_daily_metrics", **RESPONSES))
    assert actual == [
        (jan(1), 1, 2, 0, 0.75, 30, None),
        (jan(3), 0, 0, 1, None, None, 1000),
    ]


def test_community_sentiment_starts_new_window_at_six_hour_boundary(ask):
    actual = collect_sorted_tuples(ask("stream_community_sentiment", **RESPONSES))
    assert actual == [(at(1), "forum", 2, 1, -0.25), (at(1, 6), "forum", 1, 1, 0.75)]


def test_coin_alerts_check_rounded_values_and_report_previous_positive_price(ask):
    stored = rows("current_price", ("bot", -300, 7), ("bot", 2, 0), ("bot", 3, 9))
    actual = collect_dicts(
        ask("stream_coin_alerts", crypto_data=stored, **RESPONSES).orderBy("id")
    )
    assert [tuple(row.values()) for row in actual] == [
        (1, 0, "prices_positive", "bot", jan(3), 0, 1000, 7),
        (2, 0, "reasonable_price_changes", "x", jan(3), None, -1001, None),
    ]


def test_daily_run_ledger_records_separate_runs_for_last_six_days_and_remaining_days(
    ask,
):
    recent = make_response(
        9,
        at(30) - ONE_MICROSECOND,
        body(POSTS, post_record("a", title="AI"), post_record("a"), post_record(None)),
    )
    landed = RESPONSES | {
        "post_payloads": [
            *RESPONSES["post_payloads"],
            recent,
            *[make_response(10, at(24), "{")] * 2,
        ]
    }
    ledger_df = ask(
        "daily_run_ledger",
        reddit_posts=rows("title", ("a", 1, "x"), ("a", 2, "x")),
        **landed,
    )
    assert collect_sorted_tuples(ledger_df.drop("passed", "warnings")) == [
        (1, "coins", 0, 0, 0, 0, 0, 0, 0, 1),
        (1, "posts", 2, 1, 2, 1, 1, 0, 3, 2),
        (1, "repos", 0, 0, 0, 0, 0, 0, 0, 2),
        (2, "coins", 2, 0, 2, 1, 2, 0, 2, 3),
        (2, "posts", 3, 0, 5, 3, 2, 1, 5, 1),
        (2, "repos", 2, 0, 3, 2, 3, 0, 3, 2),
    ]
