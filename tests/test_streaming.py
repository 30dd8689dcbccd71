"""Tests for streaming jobs with out-of-order and duplicate input, restarts and micro-batch replay."""

import random
from pathlib import Path

import pytest

from tests.building import (
    at,
    body,
    coin_record,
    create_table_df,
    jan,
    append_input_file,
    post_record,
    repo_record,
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
from trendweave.operators.coins import with_stored_price
from trendweave.plans.load import import_snapshots
from trendweave.queries.defaults import NOW
from trendweave.queries.expected import expected_sql
from trendweave.sources.dataset import Dataset
from trendweave.sources.quarantine import response_quarantine_table
from trendweave.sources.warehouse import Warehouse
from trendweave.streaming import quality_log, responses
from trendweave.streaming.runner import start, await_queries
from trendweave.tables import QUALITY_LOG


def random_record(feed, rng):
    id = rng.randrange(5)
    metric_value = rng.choice([None, 0, 3, 2000])
    text = rng.choice(["good nlp bot", "bad nlp bot", "very good", None])
    if feed is POSTS:
        return post_record(
            f"p{id}",
            title=text,
            score=metric_value,
            subreddit=rng.choice(["a", "A", None]),
        )
    if feed is REPOS:
        return repo_record(id, name=text, stargazers_count=metric_value)
    return coin_record(
        f"c{id}",
        name=text,
        current_price=metric_value,
        price_change_percentage_24h=metric_value,
    )


def split_into_overlapping_batches(rows, rng):
    """Split the rows, in random order, into two batches that share some rows."""
    shuffled = rng.sample(rows, len(rows))
    return shuffled[: len(rows) * 2 // 3], shuffled[len(rows) // 2 :]


def make_response_batches(feeds):
    rng = random.Random(14)
    batches_by_table = {}
    for feed in feeds:
        bodies = [
            body(feed, *(random_record(feed, rng) for _ in range(3))) for _ in range(16)
        ]
        rows = [
            make_response(seq, at(rng.choice([-20, 2, 3]), seq), payload)
            for seq, payload in enumerate(bodies)
        ]
        batches_by_table[feed.responses] = [
            [*batch, make_response(99, at(2), None)]
            for batch in split_into_overlapping_batches(rows, rng)
        ]
    return batches_by_table


def run_batches_with_replay(inputs, warehouse, batches_by_table, run_job):
    """Run the job after each input batch, then rerun it as if it had crashed before committing its last micro-batch."""
    for batch_index in range(2):
        for table, batches in batches_by_table.items():
            append_input_file(inputs, table, batches[batch_index])
        run_job()
    last_commits = list(Path(warehouse.root).glob("_checkpoints/*/commits/*1*"))
    assert last_commits
    for commit in last_commits:
        commit.unlink()
    run_job()


def assert_matches_expected_sql(actual_df, query_name, inputs):
    expected = run_sql(expected_sql(query_name), inputs)
    assert expected
    assert_same_rows(collect_dicts(actual_df), expected)


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        reddit_posts=[
            {"id": "p0", "run_date": jan(day), "title": "stored"} for day in (1, 2)
        ],
        github_repos=[
            {"id": 0, "run_date": jan(day), "name": "stored"} for day in (1, 2)
        ],
        crypto_data=[
            {"id": f"c{id}", "run_date": jan(day), "current_price": id * day}
            for id in range(3)
            for day in (1, 2)
        ],
    )


def test_streamed_snapshots_match_batch_load(spark, inputs, warehouse):
    import_snapshots(Dataset(spark, inputs), warehouse)
    command = ["stream-load", "--landing", str(inputs), "--warehouse", warehouse.root]
    run_batches_with_replay(
        inputs, warehouse, make_response_batches(FEEDS), lambda: main(command, spark)
    )
    for feed in FEEDS:
        assert_matches_expected_sql(
            warehouse.read(feed.table), f"upsert_{feed.name}", inputs
        )
        assert collect_sorted_tuples(
            warehouse.read(response_quarantine_table(feed)), "request_seq"
        ) == [(99,)]


@pytest.mark.parametrize(
    ("job", "feeds", "table", "statement"),
    [
        (
            responses.start_daily_metrics,
            FEEDS,
            responses.LIVE_DAILY,
            "stream_daily_metrics",
        ),
        (
            responses.start_community_sentiment,
            [POSTS],
            responses.COMMUNITY_SENTIMENT,
            "stream_community_sentiment",
        ),
        (
            responses.start_coin_alerts,
            [COINS],
            responses.COIN_ALERTS,
            "stream_coin_alerts",
        ),
    ],
    ids=["daily metrics", "community sentiment", "coin alerts"],
)
def test_live_tables_are_independent_of_arrival_order(
    spark, inputs, warehouse, job, feeds, table, statement
):
    landing = Dataset(spark, inputs)
    warehouse.attach(COINS.table.name, lambda: landing.read(COINS.table))
    run_batches_with_replay(
        inputs,
        warehouse,
        make_response_batches(feeds),
        lambda: await_queries(job(landing, warehouse)),
    )
    assert_matches_expected_sql(warehouse.read(table), statement, inputs)


def test_late_log_rows_raise_alerts_and_split_check_gaps(spark, inputs, warehouse):
    on_time = [
        ("a", at(1)),
        ("a", at(9)),
        ("a", at(11)),
        ("a", at(12, 1)),
        ("b", at(30)),
        (None, at(9, 6)),
        ("a", None),
    ]
    late = [("a", at(5)), ("a", at(10)), *[("b", at(9, 5.99))] * 4]
    entries = [
        {
            "id": id,
            "table_name": table,
            "check_timestamp": ts,
            "status": "FAIL",
            "metric_value": id or None,
        }
        for id, (table, ts) in enumerate(on_time + late)
    ]
    log_stream = Dataset(spark, inputs).stream(QUALITY_LOG)

    def run_monitors():
        await_queries(
            quality_log.start_quality_monitor(log_stream, warehouse),
            quality_log.start_gap_monitor(log_stream, warehouse),
        )

    run_batches_with_replay(
        inputs,
        warehouse,
        {QUALITY_LOG: (entries[: len(on_time)], entries[len(on_time) :])},
        run_monitors,
    )
    windows_df = warehouse.read(quality_log.QUALITY_WINDOWS)
    assert_matches_expected_sql(windows_df, "stream_quality_monitor", inputs)
    assert (at(9), None, True) in collect_sorted_tuples(
        windows_df, "window_start", "table_name", "alert"
    )
    assert collect_sorted_tuples(
        quality_log.silences(warehouse.read(quality_log.CHECK_DAYS), NOW),
        "last_check",
        "next_check",
    ) == [
        (at(1), at(5)),
        (at(5), at(9)),
        (at(9, 5.99), at(30)),
        (at(12, 1), None),
    ]


def test_gap_monitor_reports_gap_and_clears_it_after_late_row(spark, warehouse, caplog):
    def append_and_monitor(*days, now):
        entries = [
            {"id": day, "table_name": "t", "check_timestamp": at(day)} for day in days
        ]
        warehouse.append(QUALITY_LOG, create_table_df(spark, QUALITY_LOG, entries))
        caplog.clear()
        assert (
            main(
                [
                    "watch-log",
                    "silences",
                    "--warehouse",
                    warehouse.root,
                    "--now",
                    str(now),
                ],
                spark,
            )
            == 0
        )
        return collect_sorted_tuples(
            warehouse.read(quality_log.CHECK_GAPS),
            "last_check",
            "next_check",
            "silent_hours",
        )

    assert append_and_monitor(1, 20, now=at(3)) == [(at(1), None, 48)]
    assert "t has not been checked for 48.0 hours" in caplog.messages
    assert append_and_monitor(2, now=at(3)) == [] and "silent" not in caplog.text


def get_file_sizes(folder):
    return {path.name: path.stat().st_size for path in Path(folder).rglob("*.parquet")}


def test_micro_batch_io_scales_with_batch_size_not_partition_size(
    spark, tmp_path, warehouse, monkeypatch
):
    inputs = write_inputs(tmp_path / "landing")
    rng = random.Random(0)
    ids = [rng.randbytes(40).hex() for _ in range(12_000)]
    posts = [post_record(id, title="good AI", subreddit=id[:12]) for id in ids]
    append_input_file(
        inputs,
        POSTS.responses,
        [make_response(-n, at(2), body(POSTS, *posts[n::20])) for n in range(20)],
    )
    landing = Dataset(spark, inputs)

    def start_queries(trigger_interval):
        snapshot_queries = responses.start_snapshot_load(
            landing, warehouse, trigger_interval, [POSTS]
        )
        return [
            *snapshot_queries,
            responses.start_community_sentiment(landing, warehouse, trigger_interval),
        ]

    await_queries(*start_queries(None))
    assert main(["compact", "--warehouse", warehouse.root], spark) == 0
    baseline_file_sizes = get_file_sizes(warehouse.root)
    for n in range(10):
        append_input_file(
            inputs,
            POSTS.responses,
            [
                make_response(
                    1 + n, at(2), body(POSTS, posts[n] | {"title": "bad", "score": 5})
                )
            ],
        )
    landing = Dataset(spark, inputs, max_bytes_per_batch=1)
    with monkeypatch.context() as patched:
        # Remove _scan so that any micro-batch that tries to read a table fails.
        patched.delattr(Warehouse, "_scan")
        await_queries(*(queries := start_queries(None)))

    for totals, *latest_record_stores in (
        progress.stateOperators for progress in queries[1].recentProgress
    ):
        assert [
            (store.numRowsTotal, store.numRowsUpdated) for store in latest_record_stores
        ] == [(12_000, 1)] * 3
        assert totals.numRowsUpdated == 1
        for metrics in (
            store.customMetrics for store in (totals, *latest_record_stores)
        ):
            assert (
                0 < metrics["rocksdbGetCount"] <= 3
                and metrics["rocksdbTotalBytesReadThroughIterator"] == 0
            )

    new_file_sizes = [
        size
        for name, size in get_file_sizes(warehouse.root).items()
        if name not in baseline_file_sizes
    ]
    assert [len(query.recentProgress) for query in queries] == [10, 10]
    assert (
        max(new_file_sizes) < 10_000
        and sum(new_file_sizes) < sum(baseline_file_sizes.values()) / 10
    )
    assert warehouse.read(POSTS.table).filter("score = 5").count() == 10
    totals = warehouse.sql(
        "SELECT sum(post_count), sum(ai_post_count) FROM community_sentiment"
    )
    assert totals.first() == (12_000, 11_990)


def test_replay_after_post_write_crash_does_not_double_count(
    spark, inputs, warehouse, monkeypatch
):
    original_add_changes = Warehouse.add_changes
    landing = Dataset(spark, inputs)

    def fail_after_write(*args):
        original_add_changes(*args)
        raise OSError("the machine went down")

    append_input_file(
        inputs,
        POSTS.responses,
        [make_response(1, at(2), body(POSTS, post_record("a", title="good AI")))],
    )
    with monkeypatch.context() as patched, pytest.raises(Exception, match="went down"):
        patched.setattr(Warehouse, "add_changes", fail_after_write)
        await_queries(responses.start_community_sentiment(landing, warehouse))
    await_queries(responses.start_community_sentiment(landing, warehouse))
    assert collect_sorted_tuples(warehouse.read(responses.COMMUNITY_SENTIMENT)) == [
        (at(2), "forum", 1, 1, 0.5)
    ]


def test_price_lookup_scans_latest_partitions_first_and_stops_when_all_found(
    spark, warehouse
):
    history = [
        {"id": "daily", "run_date": jan(day), "current_price": day}
        for day in range(1, 21)
    ]
    warehouse.append(
        COINS.table,
        create_table_df(spark, COINS.table, [*history, history[0] | {"id": "once"}]),
    )

    def look_up_prices(*ids):
        def read_partitions(dates):
            scanned_ranges.append((dates[0].day, dates[-1].day))
            return warehouse.read(COINS.table, dates)

        scanned_ranges = []
        quotes_df = create_table_df(
            spark, COINS.table, [{"id": id, "run_date": jan(19)} for id in ids]
        )
        priced_df = with_stored_price(
            quotes_df, warehouse.partitions(COINS.table), read_partitions
        )
        return collect_sorted_tuples(priced_df, "id", "stored_price"), scanned_ranges

    assert look_up_prices("daily") == ([("daily", 18)], [(18, 17)])
    assert look_up_prices("once", "never") == (
        [("never", None), ("once", 1)],
        [(18, 17), (16, 9), (8, 1)],
    )


def test_one_failing_query_stops_the_others(spark, inputs, warehouse):
    def fail(*_):
        raise OSError("the sink is gone")

    log_stream = Dataset(spark, inputs).stream(QUALITY_LOG)
    long_running_query = start(
        log_stream,
        "endless",
        warehouse,
        lambda batch_df, _: batch_df.count(),
        every="1 minute",
    )
    with pytest.raises(Exception, match="the sink is gone"):
        await_queries(
            long_running_query,
            start(log_stream, "failing", warehouse, fail, every=None),
        )
    assert not long_running_query.isActive


def test_raw_response_files_support_batch_and_streaming_reads(
    spark, tmp_path, warehouse
):
    payload_dir = tmp_path / "post_payloads.json"
    payload_dir.mkdir()
    for seq, title in {10: "later\nand excellent", 9: "earlier"}.items():
        payload = body(POSTS, post_record("a", title=title, score=seq)).replace(
            ", ", ",\n"
        )
        (payload_dir / f"{seq}-{at(2, seq).timestamp():.0f}.json").write_text(payload)

    landing = Dataset(spark, tmp_path, max_bytes_per_batch=1)
    (query,) = responses.start_snapshot_load(landing, warehouse, feeds=[POSTS])
    await_queries(query)
    assert len(query.recentProgress) == 2
    loaded_rows = collect_sorted_tuples(
        warehouse.read(POSTS.table), "title", "extracted_at", "score", "sentiment_score"
    )
    assert loaded_rows == [("earlier", at(2, 9), 10, 1.0)]

    (payload_dir / "notes.txt").write_text("{}")
    with pytest.raises(Exception, match="notes.txt is not called"):
        landing.read(POSTS.responses).collect()
