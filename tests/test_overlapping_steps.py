"""Tests that concurrent steps of the daily run wait for their dependencies and propagate errors."""

from concurrent.futures import Future

import pytest

from tests.building import (
    at,
    body,
    create_table_df,
    jan,
    post_record,
    make_response,
    write_inputs,
)
from tests.comparing import collect_sorted_tuples
from trendweave.feeds import COINS, POSTS
from trendweave.plans.load import load_snapshots
from trendweave.quality.checks import RecordCount, SqlCheck
from trendweave.quality.gate import run_gate
from trendweave.quality.suites import Suite, load_suites
from trendweave.runtime import meanwhile
from trendweave.sources.dataset import Dataset
from trendweave.sources.quarantine import response_quarantine_table
from trendweave.sources.user_functions import UserFunction
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, QUALITY_LOG


def test_background_step_is_awaited_and_foreground_error_takes_precedence(spark):
    with pytest.raises(KeyError), meanwhile(spark, lambda: 1 / 0) as future:
        raise KeyError
    assert future.done()
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_load_fails_when_quarantine_write_fails(
    spark, tmp_path, warehouse, monkeypatch
):
    responses = [
        make_response(1, at(2), body(POSTS, post_record("a"))),
        make_response(2, at(2), None),
    ]
    landing = Dataset(
        spark, write_inputs(tmp_path / "landing", post_payloads=responses)
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Warehouse, "insert_missing", lambda *_: 1 / 0)
        load_snapshots(landing, warehouse, [POSTS])
    load_snapshots(landing, warehouse, [POSTS])
    assert collect_sorted_tuples(
        warehouse.read(response_quarantine_table(POSTS)), "request_seq"
    ) == [(2,)]
    assert collect_sorted_tuples(warehouse.read(POSTS.table), "id") == [("a",)]


def test_detects_suites_that_may_depend_on_daily_table():
    assert [suite.may_read(DAILY.name, {}) for suite in load_suites()] == [
        False,
        False,
        False,
        True,
    ]
    user_functions = {"own": UserFunction("own", "INT", "1")}
    possibly_dependent_suites = [
        Suite(COINS.table.name, (SqlCheck("query", query="VALUES (1)"),)),
        Suite(
            COINS.table.name,
            (SqlCheck("subquery", counts="run_date IN (SELECT day FROM some_view)"),),
        ),
        Suite(COINS.table.name, where="market_cap > own()"),
    ]
    assert all(
        suite.may_read(DAILY.name, user_functions)
        for suite in possibly_dependent_suites
    )


def test_only_dependent_suite_waits_for_pending_table_write(spark, warehouse):
    class LazyWriteFuture(Future):
        def result(self, timeout=None):
            tables_checked_before_write.update(
                collect_sorted_tuples(warehouse.read(QUALITY_LOG), "table_name")
            )
            warehouse.append(
                DAILY, create_table_df(spark, DAILY, [{"analysis_date": jan(2)}])
            )

    tables_checked_before_write = set()
    warehouse.create(COINS.table, DAILY)
    suites = [Suite(COINS.table.name), Suite(DAILY.name, (RecordCount(1),), stage=2)]
    assert run_gate(
        warehouse, suites, at(2), being_written={DAILY.name: LazyWriteFuture()}
    ).passed
    assert tables_checked_before_write == {(COINS.table.name,)}
