"""Tests for the latest-record change stream that feeds the live totals, using a dict-based reference implementation."""

import random
from collections import Counter

import pytest

from tests.building import append_input_file
from trendweave.sources.dataset import Dataset
from trendweave.streaming.runner import start, await_queries
from trendweave.streaming.totals import latest_record_changes
from trendweave.tables import Table

RECORDS = Table("records", {"key": "string", "seq": "bigint", "values": "int"})


def random_batches(num_batches):
    """Generate batches with intermittent keys, late records, duplicates, nulls and a hot key in a third of all rows."""
    rng = random.Random(3)
    keys = [None, "", *(f"k{i}" for i in range(28)), *["hot"] * 15]
    records = [
        (rng.choice(keys), seq, rng.choice([None, 1, 2, 3])) for seq in range(-100, 100)
    ]
    return [
        rng.choices(records[: 25 * (batch_id + 2)], k=40)
        for batch_id in range(num_batches)
    ]


def reference_changes(batches):
    latest_by_key = {}
    for batch in batches:
        previous_by_key = dict(latest_by_key)
        changes = Counter()
        for key, seq, value in batch:
            if key not in latest_by_key or seq > latest_by_key[key][0]:
                latest_by_key[key] = seq, value
        for key, (_, value) in latest_by_key.items():
            if key not in previous_by_key:
                changes.update([(key, value, False)])
            elif value != previous_by_key[key][1]:
                changes.update(
                    [(key, value, False), (key, previous_by_key[key][1], True)]
                )
        yield changes


@pytest.fixture
def follow(spark, tmp_path, warehouse):
    """Provide a function that writes each batch to the source and starts or resumes the stream.

    The function returns the last query and all changes emitted so far, grouped by batch.
    """
    session, changes_by_batch = spark.newSession(), {}
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def collect_batch(batch_df, batch_id):
        changes_by_batch[batch_id] = Counter(map(tuple, batch_df.collect()))

    def run_stream(batches):
        for batch in batches:
            append_input_file(
                tmp_path,
                RECORDS,
                [dict(zip(RECORDS.columns, record, strict=True)) for record in batch],
            )
            stream_df = latest_record_changes(
                Dataset(session, tmp_path).stream(RECORDS), ["key"], ["values"], ["seq"]
            )
            await_queries(
                query := start(
                    stream_df, "changes", warehouse, collect_batch, every=None
                )
            )
        return query, [
            changes_by_batch[batch_id] for batch_id in sorted(changes_by_batch)
        ]

    return run_stream


def test_each_batch_retracts_exactly_the_superseded_records_across_restarts(follow):
    batches = random_batches(7)
    expected = list(reference_changes(batches))
    assert all(
        any(is_retraction for *_, is_retraction in changes) for changes in expected[1:]
    )
    assert follow(batches)[1] == expected


def test_plan_has_single_shuffle_and_no_python_udfs(follow, capsys):
    query, changes = follow([[("a", 1, 1), ("a", 1, 2), ("a", 0, 3)]])
    assert changes == [Counter([("a", 2, False)])]
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )
