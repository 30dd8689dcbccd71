"""End-to-end tests for the batch jobs, invoked through the CLI entry point."""

import json
from pathlib import Path

import pytest

from tests.building import (
    at,
    body,
    coin_record,
    jan,
    append_input_file,
    post_record,
    repo_record,
    make_response,
    write_inputs,
)
from tests.comparing import collect_sorted_tuples
from trendweave.cli import main
from trendweave.feeds import COINS, FEEDS, POSTS, REPOS
from trendweave.plans import load
from trendweave.plans.daily_run import RUN_LEDGER
from trendweave.sources.arrivals import IncrementalFileLoader
from trendweave.sources.dataset import Dataset
from trendweave.sources.quarantine import response_quarantine_table
from trendweave.sources.reports import read_reports
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, LEXICON, QUALITY_LOG

NOW = at(5, 12)


def write_valid_inputs(folder: Path) -> Path:
    """Write history for days 1, 2 and 4 and responses for days 3 to 5, which together pass every check."""
    history_rows = [
        (n, {"run_date": jan(day), "extracted_at": at(day)})
        for day in (1, 2, 4)
        for n in range(6 + day)
    ]
    response_specs = [(day, at(day, 6), range(day)) for day in (3, 4, 5)]
    return write_inputs(
        folder,
        reddit_posts=[
            {
                "id": f"p{n}",
                "title": "good AI",
                "score": 2,
                "num_comments": 1,
                **metadata,
            }
            for n, metadata in history_rows
        ],
        github_repos=[
            {"id": n, "name": "nlp", "stars": n, **metadata}
            for n, metadata in history_rows
        ],
        crypto_data=[
            {"id": f"bot{n}", "current_price": 1 + n, **metadata}
            for n, metadata in history_rows
        ],
        post_payloads=[
            make_response(
                seq,
                timestamp,
                body(
                    POSTS, *(post_record(f"p{n}", title="bad AI", score=9) for n in ids)
                ),
            )
            for seq, timestamp, ids in response_specs
        ],
        repo_payloads=[
            make_response(
                seq,
                timestamp,
                body(
                    REPOS, *(repo_record(n, name="opencv", topics=["a"]) for n in ids)
                ),
            )
            for seq, timestamp, ids in response_specs
        ],
        coin_payloads=[
            *(
                make_response(
                    seq, timestamp, body(COINS, *(coin_record(f"bot{n}") for n in ids))
                )
                for seq, timestamp, ids in response_specs
            ),
            *[make_response(9, at(5), None)] * 2,
        ],
    )


def run_cli(spark, command, **options):
    argv = command.split(" ", 1)
    for name, value in options.items():
        argv += [f"--{name.replace('_', '-')}"] + (
            [] if value is True else [str(value)]
        )
    return main(argv, spark)


def collect_snapshots(warehouse):
    return {
        feed.name: collect_sorted_tuples(warehouse.read(feed.table)) for feed in FEEDS
    }


def list_reports(warehouse):
    return collect_sorted_tuples(
        read_reports(warehouse.spark, warehouse.reports_folder),
        "report_name",
        "report_date",
    )


@pytest.fixture
def inputs(tmp_path):
    return write_valid_inputs(tmp_path / "inputs")


@pytest.fixture
def with_history(spark, inputs, warehouse):
    load.set_up(warehouse, Dataset(spark, inputs))
    return warehouse


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """Return a baseline warehouse after one successful daily run."""
    folder = tmp_path_factory.mktemp("unbroken")
    inputs = write_valid_inputs(folder / "inputs")
    warehouse = Warehouse(spark, folder / "warehouse")
    assert run_cli(spark, "set-up", warehouse=warehouse.root, history=inputs) == 0
    assert (
        run_cli(spark, "daily", landing=inputs, warehouse=warehouse.root, now=NOW) == 0
    )
    return warehouse


def test_daily_run_loads_validates_and_reports(unbroken):
    assert collect_sorted_tuples(
        unbroken.read(DAILY), "analysis_date", POSTS.count_column, POSTS.mean_column
    ) == [
        (jan(1), 7, 0.5),
        (jan(2), 8, 0.5),
        (jan(3), 3, -0.5),
        (jan(4), 10, pytest.approx(0.1)),
        (jan(5), 5, -0.5),
    ]
    assert {
        status
        for (status,) in collect_sorted_tuples(unbroken.read(QUALITY_LOG), "status")
    } == {"PASS", "WARNING"}
    assert collect_sorted_tuples(
        unbroken.read(response_quarantine_table(COINS)), "request_seq", "reason"
    ) == [(9, "unparsable")]
    assert ("daily", jan(5)) in list_reports(unbroken)


def test_setup_and_daily_run_are_idempotent(spark, inputs, unbroken):
    def collect_state():
        return (
            collect_snapshots(unbroken),
            collect_sorted_tuples(unbroken.read(DAILY)),
            collect_sorted_tuples(unbroken.read(response_quarantine_table(COINS))),
        )

    state_before = collect_state()
    assert run_cli(spark, "set-up", warehouse=unbroken.root, history=inputs) == 0
    assert (
        run_cli(spark, "daily", landing=inputs, warehouse=unbroken.root, now=at(5, 13))
        == 0
    )
    assert collect_state() == state_before
    assert collect_sorted_tuples(
        unbroken.read(RUN_LEDGER).drop("passed", "warnings", "run_at")
    ) == [
        (1, "coins", 4, 1, 12, 12, 8, 4, 33, 0),
        *((1, feed, 3, 0, 12, 12, 8, 4, 33, 0) for feed in ("posts", "repos")),
        *((2, feed, 0, 0, 0, 0, 0, 0, 33, 0) for feed in ("coins", "posts", "repos")),
    ]


def test_read_commands_succeed_on_loaded_warehouse(spark, unbroken, tmp_path, capsys):
    for command in ("analyse", "monitor"):
        assert run_cli(spark, command, warehouse=unbroken.root, now=NOW) == 0
    assert {name for name, _ in list_reports(unbroken)} == {
        "daily",
        "correlation",
        "sentiment",
        "quality",
    }

    statement = "sql SELECT 1000 + count(*) FROM reddit_posts WHERE score = :score"
    run_cli(spark, statement, warehouse=unbroken.root, parameters='{"score": 9}')
    assert "1012" in capsys.readouterr().out

    run_cli(
        spark, "query daily_metrics", data=unbroken.root, output=tmp_path / "answer"
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        unbroken.read(DAILY), *result_df.columns
    )


def test_compare_defaults_to_previous_copy_of_table(
    spark, with_history, tmp_path, caplog
):
    with_history.read(REPOS.table, [jan(1)]).write.parquet(
        with_history.path("github_repos_previous")
    )
    assert (
        run_cli(
            spark,
            "compare github_repos",
            warehouse=with_history.root,
            by="keys",
            output=tmp_path / "found",
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "found"))
    assert collect_sorted_tuples(
        result_df, "status", "source_only_keys", "shared_keys"
    ) == [("WARNING", 3, 7)]
    assert "25 rows and the target 7" in caplog.text


def test_partially_failed_load_completes_on_retry(
    spark, inputs, with_history, unbroken, monkeypatch
):
    original_write = Warehouse._write

    def fail_on_coins(warehouse, table, *args):
        if table.name == COINS.table.name:
            raise OSError("the cluster went down")
        return original_write(warehouse, table, *args)

    history = collect_snapshots(with_history)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="went down"):
        patched.setattr(Warehouse, "_write", fail_on_coins)
        load.load_snapshots(Dataset(spark, inputs), with_history)
    assert collect_snapshots(with_history) == collect_snapshots(unbroken) | {
        "coins": history["coins"]
    }

    load.load_snapshots(Dataset(spark, inputs), Warehouse(spark, with_history.root))
    assert collect_snapshots(with_history) == collect_snapshots(unbroken)


def test_load_skips_partitions_with_only_rejected_responses(
    spark, inputs, with_history
):
    append_input_file(
        inputs,
        COINS.responses,
        [
            make_response(20, at(1), "{}"),
            make_response(21, at(2), body(COINS, coin_record(None))),
        ],
    )
    assert load.load_snapshots(Dataset(spark, inputs), with_history, [COINS]) == {
        jan(3),
        jan(4),
        jan(5),
    }


def test_staged_csv_load_matches_direct_load(
    spark, inputs, with_history, unbroken, tmp_path
):
    assert run_cli(spark, "stage", landing=inputs, staging=tmp_path / "staging") == 0
    assert (
        run_cli(
            spark,
            "load-staged",
            staging=tmp_path / "staging",
            warehouse=with_history.root,
            now=NOW,
        )
        == 0
    )
    assert collect_snapshots(with_history) == collect_snapshots(unbroken)
    assert collect_sorted_tuples(with_history.read(DAILY)) == collect_sorted_tuples(
        unbroken.read(DAILY)
    )


def test_failed_check_aborts_run_but_keeps_loaded_data_and_quality_log(
    spark, inputs, warehouse, caplog
):
    append_input_file(
        inputs,
        COINS.responses,
        [
            make_response(
                10, at(5, 7), body(COINS, coin_record("free", current_price=0))
            )
        ],
    )
    assert (
        run_cli(spark, "daily", landing=inputs, warehouse=warehouse.root, now=NOW) == 1
    )
    assert "crypto_data.business_rule_prices_positive" in caplog.messages[-1]
    assert warehouse.partitions(COINS.table) == {jan(3), jan(4), jan(5)}
    assert collect_sorted_tuples(warehouse.read(RUN_LEDGER), "feed", "failed") == [
        ("coins", 2),
        ("posts", 0),
        ("repos", 0),
    ]
    logged_tables = set(
        collect_sorted_tuples(warehouse.read(QUALITY_LOG), "table_name")
    )
    assert logged_tables == {(feed.table.name,) for feed in FEEDS}
    assert not Path(warehouse.reports_folder).exists()


def test_strict_extraction_quarantines_then_fails(spark, inputs, tmp_path):
    staging = tmp_path / "staging"
    assert run_cli(spark, "stage", landing=inputs, staging=staging, strict="coins") == 1
    assert Warehouse(spark, staging).read(response_quarantine_table(COINS)).count() == 1
    assert not (staging / COINS.name).exists()


def test_backfill_loads_missing_days_and_recomputes_later_metrics(
    spark, inputs, with_history, tmp_path
):
    history = collect_snapshots(with_history)
    run_cli(spark, "refresh", warehouse=with_history.root, now=at(4))
    date_range = {"first_day": jan(0), "last_day": jan(4)}
    run_cli(
        spark,
        "backfill",
        landing=inputs,
        warehouse=with_history.root,
        now=NOW,
        output=tmp_path / "days",
        **date_range,
    )

    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "days")).drop("table_name")
        )
    ) == {
        (jan(0), "still_missing", 0, 0),
        (jan(3), "filled", 3, 3),
    }
    assert {
        name: [row for row in rows if row[1] != jan(3)]
        for name, rows in collect_snapshots(with_history).items()
    } == history
    assert collect_sorted_tuples(
        with_history.read(DAILY),
        "analysis_date",
        "analysis_timestamp",
        "reddit_github_correlation",
    ) == [
        (jan(1), at(4), None),
        (jan(2), at(4), None),
        (jan(3), NOW, 1),
        (jan(4), at(4), 1),
    ]


def test_late_response_is_loaded_incrementally_and_scored_with_stored_lexicon(
    spark, with_history, tmp_path, caplog
):
    landing = tmp_path / "a landing folder"
    on_time_response = make_response(
        7, at(5, 9), body(POSTS, post_record("new", title="great, amazing AI", score=7))
    )
    for feed in FEEDS:
        append_input_file(landing, feed.responses, [on_time_response] * (feed is POSTS))
    assert (
        run_cli(
            spark,
            "daily",
            landing=landing,
            warehouse=with_history.root,
            now=NOW,
            carry_on=True,
        )
        == 0
    )
    assert "Loaded 1 posts, of which 1 are AI-related" in caplog.messages
    assert (
        "Checked crypto_data: " in caplog.text
        and f"report_name=daily/report_date={jan(5)}" in caplog.text
    )

    append_input_file(
        landing,
        POSTS.responses,
        [
            on_time_response,
            make_response(6, at(5, 8), body(POSTS, post_record("new", title="first"))),
        ],
    )
    batch = next(
        IncrementalFileLoader(Dataset(spark, landing), POSTS, with_history).batches()
    )
    assert [Path(path).name for path in batch.paths] == ["part-1.parquet"]
    assert (
        run_cli(
            spark,
            "daily",
            landing=landing,
            warehouse=with_history.root,
            now=at(15),
            carry_on=True,
        )
        == 0
    )

    loaded_df = with_history.read(POSTS.table, [jan(5)])
    assert collect_sorted_tuples(loaded_df, "title", "score", "sentiment_score") == [
        ("first", 7, 0.75)
    ]
    ledger_df = with_history.read(RUN_LEDGER).filter("feed = 'posts'")
    assert collect_sorted_tuples(
        ledger_df, "run_number", "responses", "inserted", "updated"
    ) == [(1, 1, 1, 0), (2, 1, 0, 1)]
    assert "built-in lexicon" not in caplog.text


def test_analysis_logs_insufficient_data_and_continues(spark, with_history, caplog):
    run_cli(spark, "refresh", warehouse=with_history.root, now=NOW)
    assert run_cli(spark, "analyse", warehouse=with_history.root, now=at(1)) == 0
    assert f"Insufficient data for the sentiment report of {jan(1)}" in caplog.messages
    for day, num_nights in ((4, 3), (2, 1)):
        run_cli(
            spark,
            "analyse",
            warehouse=with_history.root,
            now=at(day),
            nights=num_nights,
        )
    assert (
        f"Insufficient data for the correlation report of {jan(3)}" in caplog.messages
    )
    assert list_reports(with_history) == [
        ("correlation", jan(4)),
        *(("sentiment", jan(day)) for day in (2, 3, 4)),
    ]


def test_rescore_rewrites_history_once_and_persists_rules_for_later_loads(
    spark, inputs, with_history, tmp_path, caplog
):
    append_input_file(
        tmp_path, LEXICON, [{"word": "ai", "kind": "polarity", "weight": 0.25}]
    )
    (tmp_path / "rules.json").write_text(
        json.dumps({"keywords": {"repos": ["opencv"]}, "whole_words": True})
    )
    rule_options = {
        "keywords": tmp_path / "rules.json",
        "lexicon": tmp_path / "sentiment_lexicon.parquet",
    }
    rows_before = collect_sorted_tuples(
        with_history.read(POSTS.table).drop(*POSTS.table.derived)
    )
    assert (
        run_cli(
            spark,
            "rescore",
            warehouse=with_history.root,
            now=NOW,
            output=tmp_path / "changes",
            **rule_options,
        )
        == 0
    )
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert collect_sorted_tuples(changes_df) == [
        (jan(1), 14, 7),
        (jan(2), 16, 8),
        (jan(4), 20, 10),
    ]
    assert (
        collect_sorted_tuples(with_history.read(POSTS.table).drop(*POSTS.table.derived))
        == rows_before
    )
    assert set(
        collect_sorted_tuples(
            with_history.read(DAILY), COINS.count_column, POSTS.mean_column
        )
    ) == {(0, 0.25)}

    run_cli(spark, "rescore", warehouse=with_history.root, now=NOW)
    assert "Rescoring rewrote 0 days of posts" in caplog.messages
    load.load_snapshots(Dataset(spark, inputs), with_history)
    derived_by_feed = {
        feed.name: set(
            collect_sorted_tuples(
                with_history.read(feed.table, [jan(5)]), *feed.table.derived
            )
        )
        for feed in FEEDS
    }
    assert derived_by_feed == {
        "posts": {(0.25, True)},
        "repos": {(True,)},
        "coins": {(False,)},
    }
