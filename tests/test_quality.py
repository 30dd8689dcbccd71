"""Tests for data quality checks, suites, the quality gate and table comparisons."""

from pathlib import Path

import pytest

from tests.building import at, create_table_df, jan, create_df
from tests.comparing import collect_sorted_tuples
from trendweave.feeds import COINS, REPOS
from trendweave.quality import comparison
from trendweave.quality.checks import (
    BusinessRule,
    Distribution,
    Freshness,
    NullPercentage,
    Range,
    RecordCount,
    SqlCheck,
    measure,
)
from trendweave.quality.gate import QualityGateError, enforce_gate, run_gate
from trendweave.quality.suites import Suite, load_suites, run_suite
from trendweave.quality.violations import validate_daily_snapshots, list_violations
from trendweave.tables import QUALITY_LOG

NOW = at(10, 12)


def collect_check_results(results_df):
    return {
        name: (status, value)
        for name, status, value in collect_sorted_tuples(
            results_df, "check_name", "status", "metric_value"
        )
    }


def create_int_df(spark, *values):
    return create_df(spark, [(value,) for value in values], x="int")


def test_null_percentage_passes_at_threshold(spark):
    rows = [(None, None if n < 3 else "", None if n < 4 else []) for n in range(20)]
    df = create_df(
        spark,
        rows,
        **{"id": "int", "at limit": "string", "over.limit": "array<string>"},
    )
    assert collect_check_results(
        measure(df, [NullPercentage(15), RecordCount(20)], NOW)
    ) == {
        "null_percentage_at limit": ("PASS", 15),
        "null_percentage_over.limit": ("WARNING", 20),
        "record_count": ("PASS", 20),
    }
    assert collect_check_results(
        measure(df.limit(0), [NullPercentage(), RecordCount()], NOW)
    ) == {"record_count": ("FAIL", 0)}


@pytest.mark.parametrize(
    ("age", "status"), [(25, "PASS"), (25.5, "WARNING"), (-2, "PASS")]
)
def test_freshness_uses_first_populated_timestamp_column(spark, age, status):
    columns = dict.fromkeys(("last_updated", "updated_at", "extracted_at"), "timestamp")
    df = create_df(
        spark, [(NOW, at(10, 12 - age), None), (NOW, at(1), None)], **columns
    )
    assert collect_check_results(measure(df, [Freshness()], NOW)) == {
        "data_freshness_updated_at": (status, age)
    }


def test_freshness_is_skipped_without_timestamp_column(spark):
    assert measure(create_int_df(spark, 1), [Freshness()], NOW).isEmpty()


def test_range_bounds_are_inclusive_and_optional(spark):
    checks = [
        Range("both", "x", 0, 10),
        Range("from", "x", minimum=0),
        Range("to", "x", maximum=9),
    ]
    results_df = measure(create_int_df(spark, 0, 10, 11, None), checks, NOW)
    assert collect_check_results(results_df) == {
        "statistical_both": ("WARNING", 1),
        "statistical_from": ("PASS", 0),
        "statistical_to": ("WARNING", 2),
    }
    assert set(collect_sorted_tuples(results_df, "min_actual", "max_actual")) == {
        (0, 11)
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ((1, 2, 3, None), [("PASS", 0.5)]),
        ((0, 2, 4), [("WARNING", 1)]),
        ((0, -2, -4), [("PASS", -1)]),
        ((5, 5), []),
        ((5,), []),
        ((-1, 1), []),
    ],
)
def test_distribution_checks_coefficient_of_variation(spark, values, expected):
    assert (
        list(
            collect_check_results(
                measure(
                    create_int_df(spark, *values), [Distribution("d", "x", 0.5)], NOW
                )
            ).values()
        )
        == expected
    )


def test_sql_check_status_depends_on_result_type_and_value(spark):
    expected = {
        "true": ("PASS", 1),
        "false": ("FAIL", 0),
        "max(x)": ("PASS", 3),
        "0": ("FAIL", 0),
        "-0.5BD": ("FAIL", -0.5),
        "null": ("WARNING", 0),
        "'7'": ("WARNING", 0),
        "array(1)": ("WARNING", 0),
    }
    actual = collect_check_results(
        measure(
            create_int_df(spark, 3),
            [SqlCheck(sql, aggregate=sql) for sql in expected],
            NOW,
        )
    )
    assert actual == {f"sql_check_{sql}": outcome for sql, outcome in expected.items()}


def test_rule_error_warns_without_blocking_other_rules(spark, warehouse):
    warehouse.attach("t", lambda: create_int_df(spark, 0, 2, None))
    rules = {
        BusinessRule("null_is_no_violation", forbids="x < 0"): ("PASS", 1),
        BusinessRule("typo", forbids="y < 0"): ("WARNING", None),
        BusinessRule("raises", aggregate="max(assert_true(x > 0)) IS NULL"): (
            "WARNING",
            None,
        ),
        BusinessRule(
            "first_cell", query="SELECT x, 9 AS x FROM t ORDER BY 1 DESC", expected=2
        ): ("PASS", 2),
        BusinessRule(
            "no_rows",
            query="SELECT x FROM t WHERE :today < DATE '2000-01-01'",
            expected=0,
        ): ("FAIL", None),
        BusinessRule("text", query="SELECT 'ok'", expected="ok"): ("PASS", None),
        BusinessRule("bad_syntax", query="SELEC 1"): ("WARNING", None),
        SqlCheck("query_raises", query="SELECT assert_true(min(x) > 0) FROM t"): (
            "WARNING",
            None,
        ),
        Range("no_column", "y", 0, 1): ("WARNING", None),
    }
    actual = collect_check_results(
        run_suite(warehouse, Suite("t", (RecordCount(), *rules)), NOW)
    )
    builtin_results = {"table_exists": ("PASS", 1), "record_count": ("PASS", 3)}
    assert actual == builtin_results | {
        rule.check_name: outcome for rule, outcome in rules.items()
    }


def test_unreadable_table_raises_instead_of_warning(warehouse):
    warehouse.create(COINS.table)
    # Simulate a corrupt Parquet file.
    partition_dir = Path(
        warehouse.path(COINS.table.name), f"run_date={jan(1)}", "stored_part=1-added"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("not parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_suite(
            warehouse,
            Suite(COINS.table.name, (RecordCount(), Range("r", "market_cap", 0))),
            NOW,
        )


def test_suite_applies_date_filter_and_skips_ignored_columns(spark, warehouse):
    rows = [(jan(2), None, None), (jan(3), 1, None)]
    warehouse.attach(
        "t", lambda: create_df(spark, rows, run_date="date", x="int", optional="int")
    )
    suite = Suite(
        "t",
        (RecordCount(), NullPercentage(0)),
        ignore=("optional",),
        where="run_date >= today - 7",
    )
    assert collect_check_results(run_suite(warehouse, suite, NOW)) == {
        "table_exists": ("PASS", 1),
        "record_count": ("PASS", 1),
        "null_percentage_run_date": ("PASS", 0),
        "null_percentage_x": ("PASS", 0),
    }


def test_suites_are_read_from_toml(tmp_path):
    path = tmp_path / "suites.toml"
    path.write_text(
        '[[suites]]\ntable = "t"\nchecks = [{ type = "range", name = "r", column = "x", minimum = 0 }]'
    )
    assert load_suites(path) == [Suite("t", (Range("r", "x", minimum=0),))]

    invalid_checks = {
        'type = "magic"': "Unknown check type",
        'type = "sql_check", name = "n"': "exactly one",
    }
    for check, expected_error in invalid_checks.items():
        path.write_text(f'[[suites]]\ntable = "t"\nchecks = [{{ {check} }}]')
        with pytest.raises(ValueError, match=expected_error):
            load_suites(path)


def test_gate_logs_results_before_failing_and_skips_later_stages(spark, warehouse):
    warehouse.attach("t", lambda: create_int_df(spark, 1, None))
    warehouse.attach("later", lambda: create_int_df(spark, 1))
    existing_log_df = create_table_df(
        spark, QUALITY_LOG, [{"id": 41, "status": "pass"}]
    )
    warehouse.append(QUALITY_LOG, existing_log_df)
    suites = [
        Suite("t", (RecordCount(3), NullPercentage())),
        Suite("absent"),
        Suite("later", stage=2),
    ]

    with pytest.raises(
        QualityGateError, match=r"absent.table_exists.*\nt.record_count"
    ):
        enforce_gate(warehouse, suites, NOW)
    assert collect_sorted_tuples(run_gate(warehouse, suites, NOW).verdicts()) == [
        ("absent", "FAIL", 1, 0, 0, 1, ["table_exists"]),
        ("later", "SKIPPED", 0, 0, 0, 0, []),
        ("t", "FAIL", 3, 1, 1, 1, ["record_count"]),
    ]
    log_rows = collect_sorted_tuples(warehouse.read(QUALITY_LOG))
    assert [row[0] for row in log_rows] == list(range(41, 50))
    assert log_rows[0] == collect_sorted_tuples(existing_log_df)[0]
    assert (44, "t", "record_count", 2, 3, "FAIL", NOW) in log_rows

    all_stages_result = run_gate(warehouse, suites, NOW, carry_on=True)
    assert not all_stages_result.passed
    assert ("later", "PASS") in collect_sorted_tuples(
        all_stages_result.verdicts(), "table_name", "verdict"
    )


def test_warnings_are_logged_without_failing_gate(spark, warehouse, caplog):
    warehouse.attach("t", lambda: create_int_df(spark, None))
    assert enforce_gate(warehouse, [Suite("t", (NullPercentage(),))], NOW).passed
    assert "t.null_percentage_x" in caplog.text


def test_violations_are_reported_per_rule_and_fail_only_affected_snapshot(spark):
    valid_fields = {"stars": 0, "created_at": NOW, "ai_related": True}
    rows = [
        {"id": n, "run_date": jan(day), **valid_fields}
        for day in (1, 2)
        for n in range(5)
    ]
    rows += [
        {"id": 9, "run_date": jan(2), "stars": -1, "created_at": at(11)},
        {"id": 9, "run_date": jan(3)},
    ]
    repos_df = create_table_df(spark, REPOS.table, rows)
    assert collect_sorted_tuples(
        list_violations({REPOS.table.name: repos_df}, load_suites(), NOW),
        "id",
        "run_date",
        "rule",
    ) == [
        ("9", jan(2), "no_future_repos"),
        ("9", jan(2), "stars_non_negative"),
    ]
    assert collect_sorted_tuples(
        validate_daily_snapshots({REPOS: repos_df}, load_suites(), NOW),
        "run_date",
        "violating_rows",
        "status",
    ) == [
        (jan(1), 0, "PASS"),
        (jan(2), 1, "FAIL"),
        (jan(3), 0, "FAIL"),
    ]


@pytest.mark.parametrize(("rows", "below"), [(50, False), (49, True), (0, True)])
def test_row_count_below_baseline_only_warns(spark, caplog, rows, below):
    assert collect_sorted_tuples(
        comparison.check_count_baseline(spark.range(rows))
    ) == [(rows, 50, below)]
    assert ("baseline" in caplog.text) == below


@pytest.mark.parametrize(
    ("source", "target", "expected"),
    [
        (21, 20, (5, "PASS")),
        (18, 20, (10, "WARNING")),
        (1, 0, (None, "WARNING")),
        (0, 0, (None, "PASS")),
    ],
)
def test_row_counts_may_differ_within_tolerance(spark, source, target, expected):
    result_df = comparison.compare_tables(spark.range(source), spark.range(target))
    assert collect_sorted_tuples(result_df) == [(source, target, *expected)]


def test_duplicate_and_null_keys_count_once(spark):
    result_df = comparison.compare_tables(
        create_int_df(spark, 1, 1, 2, None),
        create_int_df(spark, None, None, 2, 3),
        "keys",
        [["x"]],
    )
    assert collect_sorted_tuples(result_df) == [("x", 4, 4, 0, "PASS", 1, 1, 2)]
    with pytest.raises(ValueError, match="Unknown comparison"):
        comparison.compare_tables(result_df, result_df, "checksum")


def test_id_reappearing_after_gap_counts_as_new(spark):
    ids_by_day = {1: "abc", 3: "ad", 4: "bcefg"}
    df = create_df(
        spark,
        [(id, jan(day)) for day, ids in ids_by_day.items() for id in ids],
        id="string",
        run_date="date",
    )
    assert collect_sorted_tuples(comparison.compare_periods(df)) == [
        (jan(3), jan(1), 2, 3, pytest.approx(100 / 3), "PASS", 1, 2),
        (jan(4), jan(3), 5, 2, 150, "WARNING", 5, 2),
    ]
