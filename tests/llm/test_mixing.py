import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_tuples
from tests.llm.making import create_test_df, get_physical_plan
from trendweave.llm import mixing
from trendweave.llm.mixing import plan_mix, word_sizes
from trendweave.llm.recipe import build_standard_mix

SIZES = "id long, source string, size long"
WEIGHTS = "source string, weight double"
DOCUMENTS = "doc_id long, text string, source string"
LATER = "array<struct<draw: long, size: long>>"


def test_redistributes_excess_from_capped_sources_and_meets_targets(spark):
    rng = random.Random(0)
    sizes = {
        "hot": [rng.randint(1, 99) for _ in range(3_000)],
        "mid": [100] * 150,
        "tiny": [10, 0],
        None: [50] * 700,
    }
    rows = [
        (i, *row)
        for i, row in enumerate(
            (key, size) for key, doc_sizes in sizes.items() for size in doc_sizes
        )
    ]
    sizes_df = create_test_df(spark, rows, SIZES)
    weights_df = create_test_df(
        spark,
        [("hot", 1.0), ("mid", 1.0), ("tiny", 5.0), (None, 0.5), (None, 0.5)],
        WEIGHTS,
    )
    allocated_df = plan_mix(sizes_df, weights_df).allocate(sizes_df)

    uncapped_target = (sum(row[2] for row in rows) - 30 - 45_000) / 2
    targets = {"tiny": 30, "mid": 45_000, "hot": uncapped_target, None: uncapped_target}
    sampled_sizes = Counter()
    for row in allocated_df.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max(sizes[source]) / 2
        for source, target in targets.items()
    )
    assert not any(
        slow_op in get_physical_plan(allocated_df)
        for slow_op in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )

    shuffled_df = create_test_df(
        spark, rng.sample(rows, len(rows)), SIZES, partitions=5
    )
    assert collect_sorted_tuples(
        plan_mix(shuffled_df, weights_df).allocate(shuffled_df)
    ) == collect_sorted_tuples(allocated_df)
    assert collect_sorted_tuples(
        plan_mix(sizes_df, weights_df, seed=1).allocate(sizes_df)
    ) != collect_sorted_tuples(allocated_df)


def reference_water_filling(sizes, weights):
    """Compute targets by repeatedly capping sources over their limit and redistributing the remaining budget."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_targets_match_reference_and_gaps_are_filled_with_multiple_documents(spark):
    rng = random.Random(1)
    sizes = {
        f"s{n}": [rng.choice([1, 2, 3, 400]) * 2**n for _ in range(120)]
        for n in range(12)
    }
    weights = {source: rng.uniform(0.5, 3) for source in sizes}
    rows = [
        (i, *row)
        for i, row in enumerate(
            (key, size) for key, doc_sizes in sizes.items() for size in doc_sizes
        )
    ]
    sizes_df = create_test_df(spark, rows, SIZES)
    allocated_df = plan_mix(
        sizes_df, create_test_df(spark, list(weights.items()), WEIGHTS)
    ).allocate(sizes_df)
    actual = collect_sorted_tuples(
        allocated_df.groupBy("source", "target").sum("taken")
    )
    expected = reference_water_filling(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights
    )
    assert {source: target for source, target, _ in actual} == pytest.approx(expected)
    assert all(
        abs(sampled_size - target) <= max(sizes[source]) / 2
        for source, target, sampled_size in actual
    )

    candidates = F.from_json(
        F.lit(json.dumps([{"draw": size, "size": size} for size in (50, 20, 9, 7, 4)])),
        LATER,
    )
    assert spark.range(1).select(
        mixing._fill_remaining_gap(candidates, F.lit(32.0))
    ).first()[0] == (1, [20, 9, 4])


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_with_duplicate_ids_are_sampled_independently(spark, doc_id):
    rows = (
        [(doc_id, "w " * 10, "a")] * 900
        + [(doc_id, "w " * 5, "a")] * 200
        + [(1, "w " * 10_000, "b")]
    )
    df = create_test_df(spark, rows, DOCUMENTS)
    mix = build_standard_mix(sizes_df := word_sizes(df))
    sampled_sizes = dict(
        mix.allocate(sizes_df).groupBy("source").sum("taken").collect()
    )
    assert abs(sampled_sizes["a"] - 20_000 / 3) <= 5
    assert (
        dict(word_sizes(mix.apply(df)).groupBy("source").sum("size").collect())
        == sampled_sizes
    )


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    rows = [
        (1, "a\xa0b\tc\x0bd ", "x"),
        (1, "a\xa0b\tc\x0bd ", "x"),
        (None, "w " * 50_000, "x"),
        (2, None, "x"),
    ]
    rows += [(3, "", "empty"), (4, "a", "unweighed"), (5, "a", "negative")]
    df = create_test_df(spark, rows, DOCUMENTS)
    sizes_df = word_sizes(df)
    weights_df = create_test_df(
        spark,
        [("x", 1.0), ("empty", 1.0), ("negative", -1.0), ("absent", 1.0)],
        WEIGHTS,
    )
    mixed_df = plan_mix(sizes_df, weights_df, budget=10, max_epochs=2).apply(df)
    assert collect_sorted_tuples(sizes_df, "id", "size") == [
        (None, 50_000),
        (1, 3),
        (1, 3),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
    ]
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 2: 2}


def test_standard_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes_df = create_test_df(
        spark,
        [(n, source, 90) for n, source in enumerate([None, "é", "b", "a", "Z"])],
        SIZES,
    )
    targets = dict(
        collect_sorted_tuples(
            build_standard_mix(sizes_df).allocate(sizes_df), "source", "target"
        )
    )
    assert targets == {"Z": 50, "a": 100, "b": 150, "é": 50, None: 100}


def test_handles_empty_input(spark):
    sizes_df = word_sizes(create_test_df(spark, [], DOCUMENTS))
    assert build_standard_mix(sizes_df).allocate(sizes_df).collect() == []
