"""Tests for rankings and for community, repository and coin analytics."""

import math
import statistics

import pytest

from tests.building import at, create_table_df, jan
from tests.comparing import collect_dicts, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators import coins, communities, rankings, repos


def snapshots(spark, feed, columns, *rows, **constants):
    """Build a snapshot DataFrame from (id, day, *column values) tuples, with `ai_related` defaulting to True."""
    defaults = {"ai_related": True, **constants}
    records = [
        dict(zip(["id", "day", *columns.split()], row, strict=True)) for row in rows
    ]
    return create_table_df(
        spark,
        feed.table,
        [defaults | {"run_date": jan(row.pop("day"))} | row for row in records],
    )


def test_rankings_sort_nulls_first_and_break_ties_by_key(spark):
    posts_df = snapshots(
        spark,
        POSTS,
        "score num_comments ai_related",
        ("a", 2, 5, 5, True),
        ("a", 1, 4, 6, True),
        ("B", 3, 10, 0, True),
        ("huge", 1, 2**31 - 1, 2**31 - 1, True),
        ("unknown", 1, 1, None, True),
        ("unflagged", 1, 999, 0, False),
    )
    assert collect_sorted_tuples(
        rankings.most_engaging_posts(posts_df, k=4), "position", "id", "run_date"
    ) == [
        (1, "unknown", jan(1)),
        (2, "huge", jan(1)),
        (3, "B", jan(3)),
        (4, "a", jan(1)),
    ]


def test_description_preview_truncates_by_code_point(spark):
    rows = [(1, 1, 5, "🚀" * 70), (2, 1, 4, None)]
    top_repos_df = rankings.most_starred_repos(
        snapshots(spark, REPOS, "stars description", *rows)
    )
    assert collect_sorted_tuples(top_repos_df, "position", "description_preview") == [
        (1, "🚀" * 60),
        (2, None),
    ]


def test_ecosystem_health_returns_one_row_per_feed_and_rounds_half_away_from_zero(
    spark,
):
    extracted_today = {"extracted_at": at(9, 23.99)}
    feed_dfs = {
        POSTS: snapshots(
            spark,
            POSTS,
            "sentiment_score",
            ("a", 1, -0.3),
            ("b", 9, -0.375),
            **extracted_today,
        ),
        REPOS: snapshots(
            spark,
            REPOS,
            "stars",
            (1, 9, 16),
            (2, 9, 17),
            (3, 9, None),
            **extracted_today,
        ),
        COINS: snapshots(
            spark,
            COINS,
            "current_price extracted_at",
            ("a", 9, 1, at(10)),
            ("b", 9, 1, None),
        ),
    }
    assert collect_sorted_tuples(rankings.ecosystem_health(feed_dfs, jan(9))) == [
        ("Crypto AI Projects", 0, None),
        ("GitHub AI Repos", 3, 17.0),
        ("Reddit AI Activity", 2, -0.338),
    ]
    assert collect_sorted_tuples(rankings.source_record_counts(feed_dfs, jan(9))) == [
        ("Crypto", 0),
        ("GitHub", 3),
        ("Reddit", 2),
    ]


def test_engagement_uses_latest_snapshot_per_post(spark):
    posts_df = snapshots(
        spark,
        POSTS,
        "subreddit score num_comments sentiment_score ai_related",
        ("moved", 1, "x", 100, 0, 1.0, True),
        ("moved", 2, None, 100, 0, 1.0, True),
        ("a", 1, "x", 1, 1, 0.0, False),
        ("a", 2, "x", 2, None, 0.5, True),
        ("b", 1, "x", 7, 1, 0.25, True),
        ("c", 1, "x", None, 5, 0.0, True),
        ("d", 1, "X", 9, 9, 1.0, False),
    )
    assert collect_sorted_tuples(communities.engagement(posts_df)) == [
        ("X", 1, 0, 0, 0.0, None, None),
        ("x", 3, 3, 15, 1.0, 4.5, 0.25),
    ]


def test_weekly_digest_keeps_highest_scoring_snapshot_per_post_and_week(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, 9),
        ("a", 7, 9),
        ("a", 8, 1),
        ("b", 3, 9),
        ("c", 3, 8),
        ("d", 3, None),
    ]
    digest_df = communities.weekly_digest(
        snapshots(spark, POSTS, "score", *rows, subreddit="x"), k=2
    )
    assert collect_sorted_tuples(digest_df, "week", "position", "id", "run_date") == [
        (jan(1), 1, "a", jan(7)),
        (jan(1), 2, "b", jan(3)),
        (jan(8), 1, "a", jan(8)),
    ]


def test_lift_totals_include_posts_without_terms(spark):
    rows = [(f"new{n}", 20, "Agents, agents of AI") for n in range(3)]
    rows += [
        ("blank", 13, None),
        ("old", 12, "tools"),
        ("old", 20, "agents"),
        ("future", 21, "agents"),
    ]
    terms_df = communities.trending_terms(
        snapshots(spark, POSTS, "title", *rows), jan(20)
    )
    assert collect_sorted_tuples(terms_df) == [
        ("agents", 3, 0, pytest.approx((4 / 5) / (1 / 2)))
    ]


def test_forecast_zero_fills_loaded_dates_without_posts(spark):
    rows = [
        ("a", 1, "down", True),
        ("b", 1, "down", True),
        ("c", 2, None, False),
        ("d", 3, "up", True),
    ]
    posts_df = snapshots(spark, POSTS, "subreddit ai_related", *rows)
    assert collect_sorted_tuples(
        communities.forecast_posts(posts_df, jan(3), horizon=1)
    ) == [
        ("down", jan(4), -1.0, 0.0),
        ("up", jan(4), 0.5, pytest.approx(4 / 3)),
    ]
    assert communities.forecast_posts(posts_df, jan(2)).isEmpty()


def test_star_growth_ranks_ties_equally_and_skips_unknown_counts(spark):
    rows = [
        (1, 1, 0),
        (1, 4, 1),
        (2, 1, 5),
        (2, 7, 7),
        (2, 8, -1),
        (3, 1, 9),
        (3, 2, 4),
        (4, 1, 1),
        (4, 2, None),
    ]
    rows += [(5, 1, 0), (5, 2, 2**31 - 1)]
    growth_df = repos.rank_by_star_growth(
        snapshots(spark, REPOS, "stars", *rows), jan(9)
    )
    ranking = collect_sorted_tuples(growth_df, "growth_rank", "id", "stars_gained")
    assert ranking == [(1, 5, 2**31 - 1), (2, 1, 1), (2, 2, 2), (4, 3, -5)]


def test_scd2_history_creates_new_version_when_values_revert(spark):
    rows = [(1, 1, None), (1, 4, None), (1, 5, ""), (1, 6, None), (2, 1, "Go")]
    assert collect_sorted_tuples(
        repos.build_scd2_history(
            snapshots(spark, REPOS, "language", *rows), ["language"]
        )
    ) == [
        (1, 1, jan(1), jan(5), 2, None),
        (1, 2, jan(5), jan(6), 1, ""),
        (1, 3, jan(6), None, 1, None),
        (2, 1, jan(1), None, 1, "Go"),
    ]


def test_tag_trend_baseline_resets_to_zero_after_missing_week(spark):
    rows = [
        (1, 1, ["gone"]),
        (1, 2, ["ML", "ml", "", None]),
        (1, 8, ["ml"]),
        (2, 9, ["ml"]),
        (1, 22, ["ml"]),
    ]
    trends_df = repos.tag_trends(snapshots(spark, REPOS, "topics", *rows))
    assert collect_sorted_tuples(
        trends_df, "week", "tag", "repo_count", "repo_change"
    ) == [
        (jan(1), "ml", 1, 1),
        (jan(8), "ml", 2, 1),
        (jan(22), "ml", 1, 1),
    ]


def test_link_impact_matches_current_and_former_repo_names(spark):
    urls = [
        "HTTPS://Code.Example/Me/Old#top",
        "https://code.example/me/new/issues/1",
        "https://code.example/me/new",
    ]
    urls += [
        "https://code.example/me/newer",
        "https://codexexample/me/new",
        "see https://code.example/me/new",
        None,
    ]
    posts_df = snapshots(
        spark,
        POSTS,
        "url",
        *((f"p{n}", 2, url) for n, url in enumerate(urls)),
        ("p6", 3, urls[0]),
    )
    repo_rows = [
        (1, 1, "me/old", 10),
        (1, 2, "me/new", -1),
        (1, 9, "Me/New", 25),
        (1, 10, "me/new", 99),
    ]
    impact_df = repos.link_impact(
        posts_df,
        snapshots(spark, REPOS, "full_name stars", *repo_rows),
        "https://code.example",
    )
    assert collect_sorted_tuples(impact_df) == [(1, jan(2), 3, 10, 25, 15)]


def test_coin_performance_ignores_gaps_and_invalid_prices(spark):
    rows = [
        ("a", 1, 2),
        ("a", 2, 0),
        ("a", 3, 4),
        ("a", 9, 3),
        ("flat", 1, 1),
        ("flat", 2, 1),
        ("once", 1, 5),
    ]
    quotes_df = snapshots(spark, COINS, "current_price", *rows)
    performance_by_id = {
        row["id"]: row
        for row in collect_dicts(coins.compute_performance(quotes_df, jan(9)))
    }
    volatility = statistics.stdev([math.log(2), math.log(0.75)])
    assert list(performance_by_id.pop("a").values()) == [
        "a",
        True,
        3,
        0.5,
        pytest.approx(volatility),
        0.25,
    ]
    assert [list(row.values()) for row in performance_by_id.values()] == [
        ["flat", True, 2, 0.0, None, 0.0]
    ]


def test_market_index_chains_returns_across_date_gaps_weighted_by_previous_market_cap(
    spark,
):
    rows = [
        ("a", 1, 100, 1),
        ("a", 2, 200, 2),
        ("a", 4, 100, 1),
        ("b", 1, 300, 3),
        ("b", 2, 300, 3),
        ("b", 4, 600, 6),
    ]
    rows += [
        ("faulty", 1, 900, 1),
        ("faulty", 2, 900, 50),
        ("faulty", 4, 900, 1),
        ("wiped", 2, 900, 0),
    ]
    rows += [
        ("gap", 1, 900, 1),
        ("gap", 4, 900, 9),
        ("no cap", 2, None, 1),
        ("no cap", 4, 5, 2),
        ("new", 5, 1, 1),
    ]
    index_df = coins.compute_market_index(
        snapshots(spark, COINS, "market_cap current_price", *rows)
    )
    assert collect_sorted_tuples(
        index_df, "run_date", "coin_count", "change_percentage", "level"
    ) == [
        (jan(1), 4, None, 100),
        (jan(2), 3, 25, 125),
        (jan(4), 5, pytest.approx(40), pytest.approx(175)),
        (jan(5), 1, None, pytest.approx(175)),
    ]


def test_mention_counts_once_per_coin_with_matching_symbol(spark):
    post_rows = [
        ("p1", 1, "$ABC or $abc!", 0.5),
        ("p2", 1, "x$abc", 0.0),
        ("p3", 1, "$abcd abc", 1),
        ("p4", 1, None, 1),
    ]
    quote_rows = [
        ("a", 1, "Abc", 1),
        ("a", 2, "abc", 2),
        ("b", 1, "abc", 3),
        ("b", 3, "abc", 4),
    ]
    mentions_df = coins.count_mentions(
        snapshots(spark, POSTS, "title sentiment_score", *post_rows),
        snapshots(spark, COINS, "symbol price_change_24h", *quote_rows),
    )
    assert collect_sorted_tuples(mentions_df) == [
        ("a", jan(1), 2, 0.25, 1, 2),
        ("b", jan(1), 2, 0.25, 3, None),
    ]
