"""Validate landed API responses and flatten them into typed records.

Each response is accepted or rejected as a whole. Its ``status`` is the first of these that applies:

- ``unparsable``: the body is null or not a single complete JSON document;
- ``no_list``: there is no array at the feed's record path;
- ``missing_key``: a record is not an object, or lacks a required key;
- ``accepted``: anything else, including an empty array.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendweave.feeds import RECORD_ORDER_COLUMNS, Feed, Field
from trendweave.functions.dates import utc_date
from trendweave.functions.logic import all_of
from trendweave.functions.parsing import parse_epoch_seconds, parse_value

ACCEPTED = "accepted"
UNPARSABLE = "unparsable"
NO_LIST = "no_list"
MISSING_KEY = "missing_key"

_FILE_NAME_PATTERN = r"\A(\d+)-(\d+)\.json\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Sentinel keys injected into a body for parsing. They are random to avoid collisions with real keys.
_OPENING, _CLOSING, _WRITTEN = (f"k{uuid.uuid4().hex}" for _ in range(3))

# Matches the end of a key followed by a number whose original text a variant would not preserve. In JSON,
# a quote that follows a letter always closes a string.
_INEXACT_NUMBER_PATTERN = r'("(?<=\w")\s*+:\s*+)(?=-0|-?\d++[.eE]|-?\d{39})(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)'


def read_response_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read raw responses from files named ``<request_seq>-<epoch seconds>.json``.

    Any other file name raises an error, because its records could be neither ordered nor dated.
    """
    file_name = F.col("_metadata.file_name")

    def extract_name_part(group: int) -> Column:
        error = F.raise_error(
            F.format_string(
                "%s is not called <request_seq>-<epoch seconds>.json", file_name
            )
        )
        return F.when(
            file_name.rlike(_FILE_NAME_PATTERN),
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, group),
        ).otherwise(error)

    return reader.text(paths, wholetext=True, recursiveFileLookup=True).select(
        extract_name_part(1).cast("bigint").alias("request_seq"),
        F.timestamp_seconds(extract_name_part(2).cast("bigint")).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def body_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's response bodies.

    Values are variants, which distinguish a missing key from a null and keep a single type mismatch from
    invalidating its record. Undeclared keys are skipped, and duplicate keys resolve to the last value.
    """
    record_type = (
        "struct<"
        + ", ".join(f"`{key.replace('`', '``')}`: variant" for key in feed.json_keys)
        + ">"
    )
    element_type = (
        f"struct<`{feed.wrapper}`: {record_type}>" if feed.wrapper else record_type
    )
    return reduce(
        lambda inner, key: f"struct<`{key}`: {inner}>",
        reversed(feed.list_path),
        f"array<{element_type}>",
    )


def validate(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each response's ``status``, and its ``records`` if it is accepted. Requires no shuffle."""
    elements = reduce(Column.getField, feed.list_path, F.col("document"))
    records = _resolve_key_aliases(
        elements[feed.wrapper] if feed.wrapper else elements, feed
    )
    required_keys = [field.key for field in feed.fields if field.required]
    has_required_keys = F.forall(
        records, lambda record: all_of(record[key].isNotNull() for key in required_keys)
    )
    status = (
        F.when(records.isNull(), _diagnose_schema_mismatch(feed))
        .when(has_required_keys, ACCEPTED)
        .otherwise(MISSING_KEY)
    )
    body_with_quoted_numbers = F.regexp_replace(
        "body", _INEXACT_NUMBER_PATTERN, f'$1{{"{_WRITTEN}":"$2"}}'
    )
    return (
        _allow_duplicate_keys(responses_df)
        .withColumn(
            "document", _parse_json_body(body_with_quoted_numbers, body_schema(feed))
        )
        .withColumn("status", status)
        .withColumn("records", F.when(F.col("status") == ACCEPTED, records))
        .drop("document")
    )


def flatten(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed row per record, and one row with a null ``id`` for each response without records.

    Rows for rejected responses keep their ``body``, so a single pass over the JSON serves both
    ``accepted_records`` and ``rejected_responses``.
    """
    validated_df = validate(responses_df, feed).select(
        "request_seq",
        "fetched_at",
        "status",
        F.when(F.col("status") != ACCEPTED, F.col("body")).alias("body"),
        "records",
    )
    raw_fields_df = validated_df.select(
        "*", F.posexplode_outer("records").alias("pos", "record")
    ).select(
        *RECORD_ORDER_COLUMNS,
        "fetched_at",
        utc_date("fetched_at").alias("run_date"),
        "status",
        "body",
        *(
            _raw_field_value(F.col("record")[field.key], field, feed).alias(
                field.column
            )
            for field in feed.fields
        ),
    )
    return raw_fields_df.withColumns(
        {
            field.column: try_cast_field(F.col(field.column), field, feed)
            for field in feed.fields
        }
    )


def accepted_records(flattened_df: DataFrame) -> DataFrame:
    """Return the records with a non-null id, using their response's fetch time as ``extracted_at``."""
    return (
        flattened_df.filter(F.col("id").isNotNull())
        .withColumnRenamed("fetched_at", "extracted_at")
        .drop("status", "body")
    )


def rejected_responses(responses_df: DataFrame) -> DataFrame:
    """Return the distinct rejected responses and their ``reason`` from validated or flattened responses."""
    return (
        responses_df.filter(F.col("status") != ACCEPTED)
        .select("request_seq", "fetched_at", F.col("status").alias("reason"), "body")
        .distinct()
    )


def raw_records(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return every ``record`` as a variant with all of its keys, even from responses missing a required key."""
    elements = F.explode(
        _extract_record_array(_parse_json_body(F.col("body"), "variant"), feed)
    ).alias("element")
    record = F.try_variant_get(
        "element", f"$.{feed.wrapper}" if feed.wrapper else "$", "variant"
    ).alias("record")
    exploded_df = _allow_duplicate_keys(responses_df).select(
        "request_seq", "fetched_at", elements
    )
    return exploded_df.select("request_seq", "fetched_at", record)


def json_type_of(value: Column) -> Column:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array``, ``object``, or ``absent`` if missing."""
    spark_type = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    type_map = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    json_type = F.map_from_arrays(
        F.lit(list(type_map)), F.lit(list(type_map.values()))
    )[spark_type]
    return F.coalesce(
        F.when(value.isNull(), "absent").when(
            _original_number_text(value).isNull(), json_type
        ),
        F.lit("number"),
    )


def scalar_text(value: Column) -> Column:
    """Return a string's value or the original text of a number or boolean. Arrays and objects become null."""
    is_scalar = all_of(
        value.try_cast(data_type).isNull()
        for data_type in ("array<variant>", "map<string, variant>")
    )
    return F.when(is_scalar, value.try_cast("string")).otherwise(
        _original_number_text(value)
    )


def is_array_field(field: Field, feed: Feed) -> bool:
    return feed.table.columns[field.column].startswith("array")


def try_cast_field(raw_value: Column, field: Field, feed: Feed) -> Column:
    """Cast a field's text to its column type, returning null on failure. Spaces around numbers are ignored."""
    data_type = feed.table.columns[field.column]
    if data_type == "string" or is_array_field(field, feed):
        return raw_value
    if field.epoch:
        return parse_epoch_seconds(F.trim(raw_value))
    return parse_value(
        raw_value if data_type == "timestamp" else F.trim(raw_value),
        data_type,
        field.rounded,
    )


def _resolve_key_aliases(records: Column, feed: Feed) -> Column:
    if not any(field.alias for field in feed.fields):
        return records
    # Reference keys by position, because Spark cannot distinguish names that differ only in case.
    positional_names = {key: f"key_{index}" for index, key in enumerate(feed.json_keys)}

    def resolve_field(record: Column, field: Field) -> Column:
        return F.coalesce(
            record[positional_names[field.key]],
            record[positional_names[field.alias or field.key]],
        ).alias(field.key)

    renamed_records = records.cast(
        "array<struct<"
        + ", ".join(f"{name}: variant" for name in positional_names.values())
        + ">>"
    )
    return F.transform(
        renamed_records,
        lambda record: F.struct(
            *(resolve_field(record, field) for field in feed.fields)
        ),
    )


def _original_number_text(value: Column) -> Column:
    return F.try_variant_get(value, f"$.{_WRITTEN}", "string")


def _allow_duplicate_keys(responses_df: DataFrame) -> DataFrame:
    """Enable duplicate keys in variants for the session. JSON allows them, but Spark rejects them by default."""
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses_df


def _extract_record_array(document: Column, feed: Feed) -> Column:
    return F.try_variant_get(
        document, ".".join(("$", *feed.list_path)), "array<variant>"
    )


def _parse_json_body(body: Column, schema: str) -> Column:
    """Parse a body with ``schema``, returning null unless it is exactly one matching JSON document."""
    # Spark's parser stops after the first value and reads a single object as a one-element array. Wrapping
    # the body in an envelope prevents both, and any trailing text changes the envelope's keys.
    envelope = F.concat(
        F.lit(f'{{"envelope":{{"{_OPENING}":['), body, F.lit(f'],"{_CLOSING}":[]}}}}')
    )
    parsed = F.from_json(
        envelope,
        f"envelope map<string, array<{schema}>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_document(result: Column) -> Column:
        documents = result["envelope"][_OPENING]
        has_expected_keys = F.map_keys(result["envelope"]) == F.lit(
            [_OPENING, _CLOSING]
        )
        return F.when(
            result["malformed"].isNull() & has_expected_keys & (F.size(documents) == 1),
            F.get(documents, 0),
        )

    return F.get(F.transform(F.array(parsed), extract_single_document), 0)


def _diagnose_schema_mismatch(feed: Feed) -> Column:
    """Return the rejection status for a body that does not match the schema. Only these bodies are parsed twice."""
    document = _parse_json_body(F.col("body"), "variant")
    is_array_missing = _extract_record_array(document, feed).isNull()
    return (
        F.when(document.isNull(), UNPARSABLE)
        .when(is_array_missing, NO_LIST)
        .otherwise(MISSING_KEY)
    )


def _raw_field_value(value: Column, field: Field, feed: Feed) -> Column:
    """Return a field as a string or array of strings, or its default if the key is missing."""
    raw_value = (
        F.transform(value.try_cast("array<variant>"), scalar_text)
        if is_array_field(field, feed)
        else scalar_text(value)
    )
    return (
        raw_value
        if field.default is None
        else F.when(value.isNull(), F.lit(field.default)).otherwise(raw_value)
    )
