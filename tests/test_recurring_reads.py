"""Tests for incremental reads. The freshness monitor and coin alerts run all day and must avoid repeated full scans."""

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    body,
    coin_record,
    create_table_df,
    jan,
    append_input_file,
    make_response,
    write_inputs,
)
from tests.comparing import collect_sorted_tuples
from trendweave.feeds import COINS, FEEDS
from trendweave.operators.coins import with_known_price
from trendweave.operators.merge import build_changes
from trendweave.plans.monitoring import watch_freshness
from trendweave.quality.monitors import freshness
from trendweave.sources.dataset import Dataset
from trendweave.sources.files import FileSystemClient
from trendweave.sources.first_days import FirstSeenIndex
from trendweave.streaming.responses import COIN_ALERTS, start_coin_alerts
from trendweave.streaming.runner import await_queries


def coins(spark, *rows):
    quotes = [
        {
            "id": coin_id,
            "run_date": jan(day),
            "extracted_at": at(day),
            "current_price": price,
        }
        for coin_id, day, price in rows
    ]
    return create_table_df(spark, COINS.table, quotes)


def test_freshness_monitor_reads_only_changed_partitions_and_matches_full_scan(
    spark, warehouse, days_read
):
    def run_freshness_monitor():
        days_read.clear()
        actual = collect_sorted_tuples(watch_freshness(warehouse, at(6)))
        scanned_dates = set(days_read)
        assert actual == collect_sorted_tuples(
            freshness(
                {feed.table.name: warehouse.read(feed.table) for feed in FEEDS}, at(6)
            )
        )
        return scanned_dates, actual[0]

    warehouse.create(FEEDS[0].table)
    warehouse.append(COINS.table, coins(spark, *(("a", day, 1) for day in range(1, 6))))
    assert run_freshness_monitor() == (
        {jan(day) for day in range(1, 6)},
        ("crypto_data", 5, at(5), 24, False),
    )
    assert run_freshness_monitor() == (set(), ("crypto_data", 5, at(5), 24, False))

    batch_df = coins(spark, ("a", 2, 7), ("b", 2, 7), ("c", 2, 7)).withColumn(
        "seq", F.lit(1)
    )
    warehouse.add_changes(COINS.table, build_changes(batch_df, COINS.table, ["seq"]))
    warehouse.rewrite(COINS.table, [jan(5)], lambda df: df.limit(0))
    assert run_freshness_monitor() == (
        {jan(2), jan(5)},
        ("crypto_data", 6, at(4), 48, True),
    )


def test_alert_for_coin_without_prior_price_skips_history_scan_but_detects_backfill(
    spark, warehouse, days_read, tmp_path
):
    landing = write_inputs(tmp_path / "landing")
    warehouse.append(
        COINS.table,
        coins(spark, *(("old", day, day) for day in range(1, 21)), ("new", 9, 0)),
    )

    def run_alerts_and_get_scanned_dates(request_seq, coin_id):
        append_input_file(
            landing,
            COINS.responses,
            [
                make_response(
                    request_seq,
                    at(21),
                    body(COINS, coin_record(coin_id, current_price=0)),
                )
            ],
        )
        days_read.clear()
        await_queries(start_coin_alerts(Dataset(spark, landing), warehouse))
        # Exclude the partitions that store the first-seen index (Jan 1) and the alerts (Jan 21).
        return days_read - {jan(1), jan(21)}

    assert len(run_alerts_and_get_scanned_dates(1, "new")) == 19
    assert run_alerts_and_get_scanned_dates(2, "new") == set()
    assert run_alerts_and_get_scanned_dates(3, "old") == {jan(19), jan(20)}
    warehouse.append(COINS.table, coins(spark, ("new", 3, 8)))
    run_alerts_and_get_scanned_dates(4, "new")
    alerts = collect_sorted_tuples(
        warehouse.read(COIN_ALERTS), "request_seq", "stored_price"
    )
    assert alerts == [(1, None), (2, None), (3, 20), (4, 8)]


def test_first_seen_index_handles_backfill_and_interrupted_update(
    spark, warehouse, monkeypatch
):
    first_seen_index = FirstSeenIndex(
        warehouse, "first_prices", COINS.table, with_known_price
    )
    probe_df = coins(spark, ("a", 3, 0), ("a", 5, 0), ("a", 6, 0), ("b", 9, 0))
    warehouse.append(
        COINS.table, coins(spark, ("a", 5, 1), ("a", 6, 1), ("b", 5, None))
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FileSystemClient, "write_next")
        first_seen_index.update()
    assert collect_sorted_tuples(
        first_seen_index.seen_before(probe_df), "id", "run_date"
    ) == [("a", jan(6))]

    warehouse.append(COINS.table, coins(spark, ("a", 3, 1), ("a", 7, 1)))
    assert collect_sorted_tuples(
        first_seen_index.seen_before(probe_df), "id", "run_date"
    ) == [("a", jan(5)), ("a", jan(6))]
    assert collect_sorted_tuples(warehouse.read(first_seen_index.table)) == [
        ("a", jan(3)),
        ("a", jan(5)),
    ]
