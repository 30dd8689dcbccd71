"""Tests for diffing tables by key and incrementally refreshing a backup by rewriting only changed date partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import at, create_table_df, jan, create_df
from tests.comparing import collect_sorted_tuples
from trendweave.cli import main
from trendweave.feeds import REPOS
from trendweave.operators.merge import build_changes
from trendweave.plans.copies import changes_since_copy, get_backup_table, refresh_copy
from trendweave.quality import comparison
from trendweave.quality.comparison import diff_by_key
from trendweave.sources.files import FileSystemClient
from trendweave.tables import QUALITY_LOG

TABLE = REPOS.table


def repos(spark, *rows):
    return create_table_df(
        spark,
        TABLE,
        [
            {"id": repo_id, "run_date": day and jan(day), "stars": stars}
            for repo_id, day, stars in rows
        ],
    )


def reference_differences(source, target):
    for key in {row[0] for row in source + target}:
        source_counts, target_counts = (
            Counter(row for row in rows if row[0] == key) for rows in (source, target)
        )
        changed_columns = [
            name
            for index, name in enumerate("ab", 1)
            if len({row[index] for row in source_counts + target_counts}) > 1
        ]
        if source_counts and target_counts and source_counts != target_counts:
            yield key, (
                "changed" if changed_columns else "repeated"
            ), source_counts.total(), target_counts.total(), changed_columns
        elif source_counts != target_counts:
            yield key, (
                "source_only" if source_counts else "target_only"
            ), source_counts.total(), target_counts.total(), []


@pytest.mark.parametrize("buckets", [1, 4_096])
def test_diff_matches_reference_regardless_of_bucket_count(spark, monkeypatch, buckets):
    monkeypatch.setattr(comparison, "_BUCKETS_PER_DATE", buckets)
    rng = random.Random(0)

    def generate_rows(count):
        return [
            (rng.choice([None, *range(300)]), *rng.choices([None, 1], k=2))
            for _ in range(count)
        ]

    common_rows = generate_rows(300)
    source = common_rows + generate_rows(150)
    target = [*common_rows, *generate_rows(150), (None, 2, 2)]
    input_dfs = (
        create_df(spark, rows, k="int", a="int", b="int") for rows in (source, target)
    )
    actual = collect_sorted_tuples(diff_by_key(*input_dfs, ["k"]))
    assert sorted(actual, key=repr) == sorted(
        reference_differences(source, target), key=repr
    )
    assert {row[1] for row in actual} == {
        "source_only",
        "target_only",
        "changed",
        "repeated",
    }


def test_diff_handles_key_only_tables_empty_tables_and_column_name_collisions(spark):
    assert collect_sorted_tuples(
        diff_by_key(spark.range(2), spark.range(1).withColumn("own", F.lit(1)), ["id"])
    ) == [(1, "source_only", 1, 0, [])]
    assert diff_by_key(spark.range(0), spark.range(0), ["id"]).isEmpty()
    columns = {"id": "int", "source_count": "array<string>", "difference": "int"}
    input_dfs = (
        create_df(spark, [(1, tags, 0)], **columns)
        for tags in (["a", None], [None, "a"])
    )
    assert collect_sorted_tuples(diff_by_key(*input_dfs, ["id"])) == [
        (1, "changed", 1, 1, ["source_count"])
    ]


def test_refresh_reads_and_copies_only_changed_partitions(spark, warehouse, days_read):
    warehouse.append(
        TABLE,
        repos(spark, *((repo_id, day, 5) for repo_id in (1, 2) for day in range(1, 7))),
    )
    assert refresh_copy(warehouse, TABLE) == {jan(day) for day in range(1, 7)}
    assert refresh_copy(warehouse, TABLE) == set()

    updates_df = repos(spark, (1, 2, 9), (1, 3, 5), (3, 7, 1)).withColumn(
        "seq", F.lit(1)
    )
    warehouse.add_changes(TABLE, build_changes(updates_df, TABLE, ["seq"]))
    warehouse.rewrite(TABLE, [jan(1)], lambda df: df.limit(0))
    days_read.clear()
    assert collect_sorted_tuples(
        changes_since_copy(warehouse, TABLE),
        "id",
        "run_date",
        "difference",
        "changed_columns",
    ) == [
        (1, jan(1), "target_only", []),
        (1, jan(2), "changed", ["stars"]),
        (2, jan(1), "target_only", []),
        (3, jan(7), "source_only", []),
    ]
    assert refresh_copy(warehouse, TABLE) == {jan(1), jan(2), jan(7)}
    assert days_read == {jan(1), jan(2), jan(3), jan(7)}

    warehouse.compact(TABLE)
    assert (
        refresh_copy(warehouse, TABLE) == set()
        and changes_since_copy(warehouse, TABLE).isEmpty()
    )
    assert collect_sorted_tuples(
        warehouse.table("github_repos_previous")
    ) == collect_sorted_tuples(warehouse.read(TABLE))


def test_refresh_repairs_corrupt_backup_after_partial_failure(
    spark, warehouse, monkeypatch
):
    warehouse.append(TABLE, repos(spark, (1, 1, 5), (1, 2, 5), (1, 3, 5)))
    backup_table = get_backup_table(warehouse, TABLE)
    original_move = FileSystemClient.move
    moved_paths = []
    warehouse.append(
        backup_table,
        repos(spark, (1, 1, 5), *[(1, 2, 5)] * 3, (1, 3, None), (None, None, 5)),
    )

    def fail_after_first_partition(fs, source, target):
        if target.endswith("-whole"):
            if moved_paths:
                raise OSError("stopped")
            moved_paths.append(target)
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "move", fail_after_first_partition)
        refresh_copy(warehouse, TABLE)
    assert len(
        remaining_dates := refresh_copy(warehouse, TABLE)
    ) == 2 and remaining_dates < {None, jan(2), jan(3)}
    assert collect_sorted_tuples(warehouse.read(backup_table)) == collect_sorted_tuples(
        warehouse.read(TABLE)
    )


def test_refresh_rejects_missing_source_table_and_unmanaged_target_directory(
    spark, warehouse
):
    with pytest.raises(ValueError, match="not a table"):
        refresh_copy(warehouse, TABLE)
    warehouse.create(TABLE)
    repos(spark, (1, 1, 5)).write.parquet(warehouse.path("github_repos_previous"))
    with pytest.raises(ValueError, match="someone else"):
        refresh_copy(warehouse, TABLE)


def test_cli_commands_support_table_with_derived_partition_date(
    spark, warehouse, tmp_path
):
    def run_cli(command, *options):
        assert (
            main(
                [command, QUALITY_LOG.name, "--warehouse", warehouse.root, *options],
                spark,
            )
            == 0
        )

    warehouse.append(
        QUALITY_LOG,
        create_table_df(
            spark, QUALITY_LOG, [{"id": 1, "check_timestamp": at(1)}, {"id": 2}]
        ),
    )
    run_cli("copy")
    warehouse.append(
        QUALITY_LOG,
        create_table_df(spark, QUALITY_LOG, [{"id": 3, "check_timestamp": at(1, 23)}]),
    )
    run_cli("changes", "--output", f"{tmp_path}/changes")
    run_cli("compare", "--output", f"{tmp_path}/sizes")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/changes")) == [
        (3, "source_only", 1, 0, [])
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/sizes"), "source_count", "target_count"
    ) == [(3, 2)]
