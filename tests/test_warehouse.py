"""Tests for merge semantics and warehouse writes, crash recovery and SQL queries."""

from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import jan, create_df
from tests.comparing import collect_sorted_tuples
from trendweave.operators.merge import build_changes, merge, with_stored_ranks
from trendweave.sources.files import FileSystemClient
from trendweave.sources.parts import CHANGES
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import Table

NOTES = Table(
    "notes",
    {"id": "string", "run_date": "date", "title": "string", "score": "int"},
    key=("id", "run_date"),
    refreshed=("score",),
)

note_rows = st.tuples(
    st.sampled_from("ab"),
    st.sampled_from([jan(1), jan(2)]),
    st.sampled_from([None, "", "x", "y"]),
    st.none() | st.integers(0, 9),
)


def notes(spark, *rows):
    return create_df(spark, list(rows), **NOTES.columns)


def create_sequenced_notes(spark, rows):
    return create_df(
        spark, [(*row, seq) for seq, row in rows], **NOTES.columns, seq="bigint"
    )


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def reference_upsert(existing_rows, batch, last_only):
    if last_only:
        batch = {row[:2]: row for row in batch}.values()
    rows_by_key = {row[:2]: row for row in existing_rows}
    for row in batch:
        rows_by_key[row[:2]] = (*rows_by_key.get(row[:2], row)[:3], row[3])
    return set(rows_by_key.values())


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(note_rows, unique_by=lambda row: row[:2]),
    st.lists(note_rows, min_size=4),
    st.booleans(),
    st.randoms(),
)
def test_merge_matches_sequential_upserts_for_any_arrival_order(
    spark, existing_rows, batch, last_only, rng
):
    expected = reference_upsert(existing_rows, batch, last_only)
    shuffled_rows = rng.sample(list(enumerate(batch, start=-2)), len(batch))
    single_batch_df = merge(
        notes(spark, *existing_rows),
        create_sequenced_notes(spark, shuffled_rows),
        NOTES,
        ["seq"],
        last_only,
    )
    assert set(collect_sorted_tuples(single_batch_df)) == expected

    incremental_df = notes(spark, *existing_rows)
    for micro_batch in (shuffled_rows[:3], shuffled_rows[2:]):
        incremental_df = merge(
            incremental_df,
            create_sequenced_notes(spark, micro_batch),
            with_stored_ranks(NOTES),
            ["seq"],
            last_only,
        )
    assert set(collect_sorted_tuples(incremental_df, *NOTES.columns)) == expected


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.append(
        NOTES,
        notes(
            spark,
            ("a", jan(1), "one", 1),
            ("a", jan(2), "two", 2),
            ("b", jan(2), "b", 2),
        ),
    )
    unaffected_mtimes = get_file_mtimes(f"{warehouse.path('notes')}/run_date={jan(1)}")
    for _ in range(2):
        warehouse.upsert(
            NOTES,
            notes(spark, ("a", jan(2), "edited", None), ("a", jan(3), "three", 3)),
        )
        assert collect_sorted_tuples(warehouse.read(NOTES)) == [
            ("a", jan(1), "one", 1),
            ("a", jan(2), "two", None),
            ("a", jan(3), "three", 3),
            ("b", jan(2), "b", 2),
        ]
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(warehouse.root).items()
    )
    assert not get_file_mtimes(f"{warehouse.root}/_drafts")


def test_interrupted_upsert_is_atomic_per_partition(spark, warehouse, monkeypatch):
    warehouse.append(
        NOTES, notes(spark, ("a", jan(1), "kept", 0), ("a", jan(2), "kept", 0))
    )
    batch_df = notes(spark, ("a", jan(1), "edited", 1), ("a", jan(2), "edited", 1))
    remaining_moves = [FileSystemClient.move]

    def fail_after_first_partition(*args):
        if not remaining_moves:
            raise OSError("the machine went down")
        remaining_moves.pop()(*args)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="went down"):
        patched.setattr(FileSystemClient, "move", fail_after_first_partition)
        warehouse.upsert(NOTES, batch_df)
    assert collect_sorted_tuples(warehouse.read(NOTES), "title", "score") == [
        ("kept", 0),
        ("kept", 1),
    ]
    Warehouse(spark, warehouse.root).upsert(NOTES, batch_df)
    assert (
        collect_sorted_tuples(warehouse.read(NOTES), "title", "score")
        == [("kept", 1)] * 2
    )


def test_changes_are_merged_on_read_and_compacted_when_larger_than_base_partition(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "a folder")
    warehouse.append(
        NOTES, notes(spark, ("a", jan(1), "stored", 0), ("a", jan(3), "other", 0))
    )
    expected = [
        ("a", jan(1), "stored", 9),
        ("a", jan(3), "other", 0),
        ("b", jan(2), "2", 9),
    ]
    for batch_count, seq in enumerate((5, 9, 2, 9), 1):
        batch_df = create_sequenced_notes(
            spark,
            [
                (seq, (id, day, str(seq), seq))
                for id, day in (("a", jan(1)), ("b", jan(2)))
            ],
        )
        warehouse.add_changes(NOTES, build_changes(batch_df, NOTES, ["seq"]))
        assert [part.kind for part in warehouse.parts(NOTES)].count(
            CHANGES
        ) == 2 * batch_count % 8
        if batch_count == 3:
            assert (
                collect_sorted_tuples(warehouse.sql("SELECT * FROM notes")) == expected
            )
            assert (
                collect_sorted_tuples(warehouse.read(NOTES, [jan(2)])) == expected[2:]
            )
    warehouse.free(NOTES, timedelta(0))
    assert (
        collect_sorted_tuples(
            spark.read.parquet(warehouse.path("notes")), *NOTES.columns
        )
        == expected
    )


def test_greatest_uses_parquet_aggregate_pushdown(spark, warehouse, capsys):
    warehouse.append(NOTES, notes(spark, ("a", jan(1), "x", 7), ("a", jan(2), "x", 3)))
    max_score_df = warehouse.greatest(NOTES, "score")
    max_score_df.explain()
    assert (
        max_score_df.first()[0] == 7
        and "PushedAggregation: [MAX(score)]" in capsys.readouterr().out
    )


def test_upsert_rejects_rows_outside_declared_partitions(spark, warehouse):
    warehouse.append(NOTES, notes(spark, ("a", jan(1), "kept", 1)))
    with pytest.raises(Exception, match="outside the partitions"):
        warehouse.upsert(
            NOTES, notes(spark, ("b", jan(1), "stray", 2)), partitions=[jan(2)]
        )
    assert collect_sorted_tuples(warehouse.read(NOTES), "title") == [("kept",)]


def test_insert_missing_preserves_existing_rows(spark, warehouse):
    warehouse.insert_missing(NOTES, notes(spark, ("a", jan(1), "first", 1)))
    warehouse.insert_missing(
        NOTES, notes(spark, ("a", jan(1), "second", 2), ("b", jan(1), "second", 2))
    )
    assert collect_sorted_tuples(warehouse.read(NOTES), "id", "title") == [
        ("a", "first"),
        ("b", "second"),
    ]


def test_task_output_from_killed_job_is_not_committed_by_next_write(spark, warehouse):
    df = notes(spark, ("a", jan(1), "once", 1))
    df.write.partitionBy("run_date").parquet(
        f"{warehouse.path('notes')}/_temporary/0/task_of_the_killed_job"
    )
    warehouse.insert_missing(NOTES, df)
    assert collect_sorted_tuples(warehouse.read(NOTES)) == collect_sorted_tuples(df)


def test_empty_table_and_missing_partition_have_declared_schema(warehouse):
    assert not warehouse.exists("notes")
    warehouse.create(NOTES)
    for df in (
        warehouse.read(NOTES),
        warehouse.read(NOTES, [jan(1)]),
        warehouse.table("notes"),
    ):
        assert (df.count(), dict(df.dtypes)) == (0, NOTES.columns)


def test_sql_binds_parameters_as_values(spark, warehouse):
    # The id is a synthetic SQL injection string used only for this test.
    injection_id = "x' OR '1' = '1"
    warehouse.append(
        NOTES, notes(spark, ("a", jan(1), "{}", 1), (injection_id, jan(1), "{}", 2))
    )
    result_df = warehouse.sql(
        "WITH n AS (FROM NOTES) SELECT score FROM n WHERE id = :id AND title = '{}'",
        {"id": injection_id},
    )
    assert collect_sorted_tuples(result_df) == [(2,)]
    assert not spark.catalog.tableExists("notes")


def test_sql_preserves_existing_temp_view_with_same_name(spark, warehouse):
    warehouse.attach("mine", lambda: spark.range(1))
    spark.range(5).createTempView("mine")
    try:
        assert warehouse.sql("SELECT * FROM mine").count() == 1
        assert spark.table("mine").count() == 5
    finally:
        spark.catalog.dropTempView("mine")


def test_attached_table_is_read_only(spark, warehouse):
    warehouse.attach(
        "notes", lambda: notes(spark, ("a", jan(1), "x", 1), ("a", jan(2), "x", 2))
    )
    assert collect_sorted_tuples(warehouse.read(NOTES, [jan(2)]), "score") == [(2,)]
    with pytest.raises(ValueError, match="cannot be written"):
        warehouse.append(NOTES, notes(spark))
