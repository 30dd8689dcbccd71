"""Tests for CSV I/O, staged line parsing, schema conformance and reports. The malformed lines are synthetic."""

import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.building import at, create_table_df, jan, create_df
from tests.comparing import collect_dicts, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.sources import staged_lines
from trendweave.sources.csv_files import read_csv, write_csv
from trendweave.sources.reports import read_reports, write_report
from trendweave.tables import STAGED_COIN_LINES, conform_to_schema

EDGE_CASE_TEXTS = [None, "", " ", "NA", "null", "NaN", "\\N", "007"]
EDGE_CASE_TEXTS += ['"', '""', "\\", "a\r\nb", "\r", "\n", "#x", "\N{BOM}x"]


def round_trip_csv(df, folder):
    write_csv(df, str(folder))
    return read_csv(df.sparkSession, str(folder), df.schema)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    characters = 'a ,"\\\r\n\t#\0\N{NO-BREAK SPACE}\N{LINE SEPARATOR}é🚀'
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(characters, k=n % 7)) for n in range(3000)
    ]
    texts.append("long, " * 100_000)
    rows = [(rng.choice(texts[:-1]), index, text) for index, text in enumerate(texts)]
    original_df = create_df(spark, rows, first="string", number="int", last="string")
    assert collect_sorted_tuples(
        round_trip_csv(original_df, tmp_path / "csv")
    ) == collect_sorted_tuples(original_df)


def test_csv_round_trip_preserves_arrays_and_timestamps(spark, tmp_path):
    rows = [
        {
            "id": 1,
            "run_date": jan(1),
            "topics": EDGE_CASE_TEXTS,
            "created_at": at(1).replace(microsecond=1),
        },
        {
            "id": 2,
            "topics": [],
            "created_at": datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        },
        {},
    ]
    repos_df = create_table_df(spark, REPOS.table, rows)
    assert collect_sorted_tuples(
        round_trip_csv(repos_df, tmp_path / "csv")
    ) == collect_sorted_tuples(repos_df)


def test_csv_round_trip_preserves_rows_identical_to_header(spark, tmp_path):
    df = create_df(spark, [("a", "b"), ("a", "b")], a="string", b="string")
    assert round_trip_csv(df, tmp_path / "csv").count() == 2


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(create_table_df(spark, POSTS.table, []), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def parse_coin_lines(spark, lines, staged_at=None):
    rows = [
        {"line_id": line_id, "staged_at": staged_at, "line": line}
        for line_id, line in enumerate(lines)
    ]
    return staged_lines.parse_lines(
        create_table_df(spark, STAGED_COIN_LINES, rows), COINS, at(9, 23)
    )


def test_parse_lines_assigns_validation_status_to_each_line(spark):
    expected = {
        ",".join(field.column for field in COINS.fields): "header",
        None: "null_line",
        "": "wrong_field_count",
        " ": "wrong_field_count",
        "a,,,,,,,,": "wrong_field_count",
        "a,,,,,,,,,,": "wrong_field_count",
        'a,"b,,,,,,,,': "wrong_field_count",
        ",s,n,,,,,,,": "empty_id",
        '"",s,n,,,,,,,': "empty_id",
        "a,,,n/a,,,,,,": "bad_current_price",
        "a,,,nan,,,,,,": "bad_current_price",
        "a,,,1e12,,,,,,": "bad_current_price",
        "a,,,,,2147483647.5,,,,": "bad_market_cap_rank",
        "a,,,,,,,,,yesterday": "bad_last_updated",
        "a,,,,,,,,,": "good",
        "#a,,,,,,,,,": "good",
        "id,symbol,name,,,,,,,": "good",
    }
    parsed_df = parse_coin_lines(spark, expected)
    assert dict(collect_sorted_tuples(parsed_df, "line", "verdict")) == expected
    assert staged_lines.rejected_lines(parsed_df).count() == 13


def test_valid_line_is_cast_to_schema_and_filled_with_defaults(spark):
    line = 'NA, null ,"Coin, ""Classic"" \\",3.5e-08,12.5,"7.0",,-1.23455,,2024-01-02T00:00:00.5+01:00'
    (row,) = collect_dicts(
        staged_lines.accepted_lines(parse_coin_lines(spark, [line]), COINS, at(9, 23))
    )
    assert list(row.values()) == [
        *(
            0,
            "NA",
            jan(9),
            " null ",
            'Coin, "Classic" \\',
            Decimal("0.00000004"),
            13,
            7,
            None,
            Decimal("-1.2346"),
        ),
        *(None, at(1, 23).replace(microsecond=500_000), at(9, 23), False),
    ]


def test_conform_to_schema_reorders_casts_and_fills_columns(spark):
    partial_df = create_df(
        spark, [(5, "x", "a")], score="bigint", extra="string", id="string"
    )
    (row,) = collect_dicts(conform_to_schema(partial_df, POSTS.table, at(3)))
    non_null_values = {
        "id": "a",
        "score": 5,
        "run_date": jan(3),
        "extracted_at": at(3),
        "ai_related": False,
    }
    assert row == dict.fromkeys(POSTS.table.columns) | non_null_values


@pytest.fixture
def coins(spark):
    shared_values = {
        "current_price": "123456789012.12345678",
        "market_cap": 2**63 - 1,
        "ai_related": True,
    }
    rows = [
        {
            "id": f"c{n}",
            "run_date": jan(n),
            "name": text,
            "last_updated": at(n).replace(microsecond=999_999),
            **shared_values,
        }
        for n, text in enumerate([*EDGE_CASE_TEXTS, "Trailing 币🚀  ", "long" * 20_000])
    ]
    return create_table_df(spark, COINS.table, [*rows, {"id": "blank"}])


def test_rerun_overwrites_only_report_with_same_name_and_date(spark, tmp_path):
    def save_report(name, day, *texts):
        write_report(
            create_df(spark, [(text,) for text in texts], report="string"),
            str(tmp_path),
            name,
            jan(day),
        )

    save_report("daily", 1, "old")
    save_report("daily", 2, "next day")
    save_report("mood", 1, "two\nlines")
    save_report("daily", 1, "new")
    save_report("mood", 1)
    assert collect_sorted_tuples(read_reports(spark, str(tmp_path))) == [
        ("daily", jan(1), "new"),
        ("daily", jan(2), "next day"),
        ("mood", jan(1), "two\nlines"),
    ]
