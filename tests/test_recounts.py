"""Tests for recomputing streaming aggregates after checkpoint loss or a rule change."""

import shutil

import pytest

from tests.building import (
    at,
    body,
    jan,
    append_input_file,
    post_record,
    make_response,
    write_inputs,
)
from tests.comparing import collect_sorted_tuples
from trendweave.cli import main
from trendweave.feeds import POSTS
from trendweave.operators.relevance import KeywordRules
from trendweave.sources.dataset import Dataset
from trendweave.sources.rules import store_rules
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming.responses import (
    COMMUNITY_SENTIMENT,
    LIVE_DAILY,
    start_community_sentiment,
    start_daily_metrics,
)
from trendweave.streaming.runner import await_queries


@pytest.fixture
def landing(tmp_path):
    return write_inputs(tmp_path / "landing")


def post(landing, request_seq, day, post_id, title):
    append_input_file(
        landing,
        POSTS.responses,
        [
            make_response(
                request_seq, at(day), body(POSTS, post_record(post_id, title=title))
            )
        ],
    )


def test_aggregates_are_recomputed_after_checkpoint_loss(
    spark, warehouse, landing, tmp_path, caplog
):
    def run_daily_metrics(target_warehouse):
        await_queries(start_daily_metrics(Dataset(spark, landing), target_warehouse))
        return collect_sorted_tuples(
            target_warehouse.read(LIVE_DAILY), "analysis_date", POSTS.count_column
        )

    post(landing, 1, 1, "a", "ai")
    assert (
        run_daily_metrics(warehouse) == [(jan(1), 1)]
        and "no checkpoint" not in caplog.text
    )
    shutil.copytree(
        warehouse.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    post(landing, 2, 1, "b", "ai")
    assert (
        run_daily_metrics(Warehouse(spark, tmp_path / "restored")) == [(jan(1), 2)]
        and "no checkpoint" in caplog.text
    )


def test_rule_change_warns_until_recount_then_stream_resumes(
    spark, warehouse, landing, caplog
):
    def run_community_sentiment():
        caplog.clear()
        await_queries(
            query := start_community_sentiment(Dataset(spark, landing), warehouse)
        )
        (counts,) = collect_sorted_tuples(
            warehouse.read(COMMUNITY_SENTIMENT), "post_count", "ai_post_count"
        )
        return (
            counts,
            sum(progress.numInputRows for progress in query.recentProgress),
            "other keywords" in caplog.text,
        )

    post(landing, 1, 1, "a", "said")
    post(landing, 2, 1, "b", "ai")
    assert run_community_sentiment() == ((2, 2), 2, False)
    store_rules(
        warehouse, Dataset(spark, landing).scorer, KeywordRules(whole_words=True)
    )
    assert run_community_sentiment() == ((2, 2), 0, True)

    path_args = ["--landing", str(landing), "--warehouse", warehouse.root]
    assert main(["recount", "community-sentiment", *path_args], spark) == 0
    assert run_community_sentiment() == ((2, 1), 0, False)
    post(landing, 3, 1, "b", "edited")
    assert run_community_sentiment() == ((2, 0), 1, False)
