"""Tests for response validation and flattening. The malformed response bodies are synthetic."""

import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest

from tests.building import (
    at,
    body,
    coin_record,
    create_table_df,
    jan,
    post_record,
    repo_record,
    make_response,
)
from tests.comparing import collect_dicts, collect_sorted_tuples
from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators.relevance import flag
from trendweave.sources import payloads

# Exclusive upper bound and scale for each numeric column type.
NUMBER_COLUMNS = {
    "int": (2**31, 0),
    "bigint": (2**63, 0),
    "decimal(20,8)": (10**12, 8),
    "decimal(10,4)": (10**6, 4),
}


def landed(spark, feed, bodies):
    return create_table_df(
        spark,
        feed.responses,
        [make_response(n, at(10, 23.5), text) for n, text in enumerate(bodies)],
    )


def records(spark, feed, *bodies):
    accepted_df = payloads.accepted_records(
        payloads.flatten(landed(spark, feed, bodies), feed)
    )
    return collect_dicts(accepted_df.orderBy("request_seq", "pos"))


def get_validation_statuses(spark, feed, bodies):
    return dict(
        collect_sorted_tuples(
            payloads.validate(landed(spark, feed, bodies), feed), "body", "status"
        )
    )


def drop_key(record, key):
    return {name: value for name, value in record.items() if name != key}


def test_repo_responses_get_first_matching_status(spark):
    valid_record = repo_record(1)
    expected = {
        None: "unparsable",
        "": "unparsable",
        "503 Service Unavailable": "unparsable",
        "<html>back soon</html>": "unparsable",
        body(REPOS, valid_record)[:-1]: "unparsable",
        body(REPOS, valid_record) + " trailing": "unparsable",
        body(REPOS, valid_record) + "," + body(REPOS, valid_record): "unparsable",
        "{'items': []}": "unparsable",
        body(REPOS, valid_record) + '],"closed":true} <html>': "unparsable",
        body(REPOS, valid_record) + '],"other":[': "unparsable",
        body(REPOS, valid_record) + "]}}": "unparsable",
        '{"items": [], "total": 01.5}': "unparsable",
        '{"items": [], "total": 1.e5}': "unparsable",
        '{"error":1,"error":2}': "no_list",
        body(REPOS, valid_record).replace(
            '"size": 1', '"size": {"n":1,"n":2}'
        ): "accepted",
        "null": "no_list",
        "7": "no_list",
        "[]": "no_list",
        '{"message": "slow down"}': "no_list",
        '{"items": null}': "no_list",
        '{"items": ""}': "no_list",
        '{"ITEMS": []}': "no_list",
        json.dumps({"items": valid_record}): "no_list",
        json.dumps([{"items": [valid_record]}]): "no_list",
        body(REPOS, valid_record, drop_key(valid_record, "size")): "missing_key",
        body(
            REPOS, drop_key(valid_record, "id") | {"ID": 1, "owner": {"id": 1}}
        ): "missing_key",
        body(REPOS, 5, valid_record): "missing_key",
        body(REPOS, None): "missing_key",
        body(REPOS, [valid_record]): "missing_key",
        body(REPOS): "accepted",
        body(REPOS, dict.fromkeys(valid_record)): "accepted",
        body(REPOS, valid_record | {"size": {"kb": 1}}): "accepted",
        "\n " + json.dumps({"items": [valid_record]}, indent=1) + "\n": "accepted",
        body(REPOS, valid_record).replace('"id": 1', '"id": 1, "id": 2'): "accepted",
    }
    assert get_validation_statuses(spark, REPOS, expected) == expected


def test_validation_uses_feed_specific_record_path(spark):
    post_cases = {
        '{"data": {"children": []}}': "accepted",
        '{"data": []}': "no_list",
        '{"children": []}': "no_list",
        json.dumps({"data": {"children": [post_record("a")]}}): "missing_key",
        '{"data": {"children": [{"data": "text"}]}}': "missing_key",
    }
    coin_cases = {
        "[]": "accepted",
        json.dumps(coin_record("a")): "no_list",
        "[[]]": "missing_key",
        "[": "unparsable",
    }
    assert get_validation_statuses(spark, POSTS, post_cases) == post_cases
    assert get_validation_statuses(spark, COINS, coin_cases) == coin_cases


def test_invalid_record_rejects_entire_response_without_affecting_others(spark):
    invalid_body = body(POSTS, post_record("b"), drop_key(post_record("c"), "title"))
    flattened_df = payloads.flatten(
        landed(spark, POSTS, [body(POSTS, post_record("a")), invalid_body, None]), POSTS
    )
    assert collect_sorted_tuples(payloads.accepted_records(flattened_df), "id") == [
        ("a",)
    ]
    assert collect_sorted_tuples(
        payloads.rejected_responses(flattened_df), "request_seq", "reason", "body"
    ) == [
        (1, "missing_key", invalid_body),
        (2, "unparsable", None),
    ]


def test_missing_key_uses_default_and_explicit_null_is_preserved(spark):
    posts = records(
        spark,
        POSTS,
        body(
            POSTS,
            post_record("a"),
            post_record("b", selftext=None, author=None, url=None),
        ),
    )
    assert [(row["selftext"], row["author"], row["url"]) for row in posts] == [
        ("", "[deleted]", ""),
        (None,) * 3,
    ]

    tags = ["ML", "", None, "ML"]
    payload = body(
        REPOS,
        repo_record(1),
        repo_record(2, topics=None, language=None),
        repo_record(3, topics=tags),
    )
    assert [
        (row["language"], row["topics"]) for row in records(spark, REPOS, payload)
    ] == [
        ("", []),
        (None, None),
        ("", tags),
    ]


def test_null_id_record_is_dropped_without_shifting_positions(spark):
    (row,) = records(spark, POSTS, body(POSTS, post_record(None), post_record("b")))
    assert (row["pos"], row["id"], row["run_date"], row["extracted_at"]) == (
        1,
        "b",
        jan(10),
        at(10, 23.5),
    )


def test_text_is_preserved_verbatim(spark):
    texts = [
        ' "quoted", \\ \t\r\n ',
        "null",
        "12.0",
        '"a": 1e5',
        ": 1.50",
        "naïve 学習 🚀\u0000",
    ]
    payload = body(POSTS, *(post_record("a", title=text) for text in texts))
    assert [row["title"] for row in records(spark, POSTS, payload)] == texts


def test_value_incompatible_with_column_type_becomes_null(spark):
    cases = [
        (7, 7),
        (-7.0, -7),
        (7.5, None),
        ("hidden", None),
        (True, None),
        ([7], None),
        (2**31, None),
    ]
    payload = body(POSTS, *(post_record("a", score=score) for score, _ in cases))
    assert [row["score"] for row in records(spark, POSTS, payload)] == [
        expected for _, expected in cases
    ]

    (repo,) = records(
        spark,
        REPOS,
        body(REPOS, repo_record("x"), repo_record(1, topics="ml", updated_at=2024)),
    )
    assert (repo["topics"], repo["updated_at"]) == (None, None)


def test_arrays_and_objects_in_string_columns_become_null_and_are_not_flagged(spark):
    payload = body(
        POSTS, post_record({"x": 1}), post_record("a", title={"ai": 1}, selftext=["ai"])
    )
    posts_df = flag(
        payloads.accepted_records(
            payloads.flatten(landed(spark, POSTS, [payload]), POSTS)
        ),
        POSTS,
    )
    assert collect_sorted_tuples(posts_df, "id", "title", "selftext", "ai_related") == [
        ("a", None, None, False)
    ]

    payload = body(
        REPOS,
        repo_record(1, description={"k": "nlp"}, topics=["a", {"k": 1}, ["b"], 7]),
    )
    (repo,), (coin,) = records(spark, REPOS, payload), records(
        spark, COINS, body(COINS, coin_record("a", symbol=["s"]))
    )
    assert (repo["description"], repo["topics"], coin["symbol"]) == (
        None,
        ["a", None, None, "7"],
        None,
    )


def test_numbers_and_booleans_in_string_columns_are_preserved_verbatim(spark):
    literals = ["12", "12.0", "1.50E+3", "-0", "9" * 45, "true"]
    bodies = [
        body(POSTS, post_record("a", title="?")).replace('"?"', value)
        for value in literals
    ]
    assert [row["title"] for row in records(spark, POSTS, *bodies)] == literals


def test_coin_numbers_round_half_away_from_zero_using_exact_literals(spark):
    cases = {
        "12.5": (Decimal("12.5"), 13),
        "-12.5": (Decimal("-12.5"), -13),
        "1.5e-08": (Decimal("0.00000002"), 0),
        "2.5E3": (Decimal(2500), 2500),
        "123456789012.123456785": (Decimal("123456789012.12345679"), 123456789012),
        "1.23456789012123456785e11": (Decimal("123456789012.12345679"), 123456789012),
        "9.007199254740993e15": (None, 9007199254740993),
        "0.4" + "9" * 50: (Decimal("0.5"), 0),
        "9007199254740993.4": (None, 9007199254740993),
        "9223372036854775808": (None, None),
        "1e300": (None, None),
        "1e-300": (Decimal(0), 0),
    }
    template = body(COINS, coin_record("a", current_price="?", market_cap="?"))
    actual = records(
        spark, COINS, *(template.replace('"?"', number) for number in cases)
    )
    assert [(row["current_price"], row["market_cap"]) for row in actual] == list(
        cases.values()
    )


def test_timestamp_parsing_preserves_instant(spark):
    noon = datetime(2024, 1, 2, 12, tzinfo=UTC)
    cases = {
        "2024-01-02T12:00:00Z": noon,
        "2024-01-02T17:30:00+05:30": noon,
        "2024-01-02T07:00-0500": noon,
        "2024-01-02 12:00:00": noon,
        "2024-01-02T12:00:00.000123Z": noon.replace(microsecond=123),
        "2024-01-02": noon.replace(hour=0),
        "2024-02-30T00:00:00Z": None,
        "12:00:00": None,
        "unknown": None,
    }
    payload = body(COINS, *(coin_record("a", last_updated=text) for text in cases))
    assert [row["last_updated"] for row in records(spark, COINS, payload)] == list(
        cases.values()
    )

    epoch_cases = {
        1704196800.123456: noon.replace(microsecond=123456),
        1704196800: noon,
        1e18: None,
        "soon": None,
    }
    payload = body(
        POSTS, *(post_record("a", created_utc=value) for value in epoch_cases)
    )
    assert [row["created_utc"] for row in records(spark, POSTS, payload)] == list(
        epoch_cases.values()
    )


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def reference_finding(value, field, column_type):
    """Return (outcome, number, text) if the value does not match its string or numeric column type, else None."""
    if column_type == "string":
        if isinstance(value, RawJsonNumber | bool):
            return "converted", None, json.dumps(value).strip('"')
        return None if isinstance(value, str) else ("lost", None, None)
    if not isinstance(value, str) or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    ):
        return "lost", None, None
    upper_bound, scale = NUMBER_COLUMNS[column_type]
    number = Decimal(value).quantize(
        Decimal(10) ** -scale, context=Context(prec=999, rounding=ROUND_HALF_UP)
    )
    if abs(number) >= upper_bound or (
        number != Decimal(value) and not scale and not field.rounded
    ):
        return "lost", None, None
    return ("converted", number, None) if type(value) is str else None
