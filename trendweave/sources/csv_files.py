"""Read and write CSV folders with lossless round trips.

The files are standard RFC 4180 CSV with a header. Null is an empty field and the empty string is
``""``, so no sentinel value is reserved. Timestamps are UTC with microsecond precision, and nested values are JSON.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendweave.sources.nested import flat_schema, nested_from_json, nested_to_json

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
MAX_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a folder that must not exist yet."""
    nested_to_json(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv``. A mismatched header or malformed row raises an error."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # By default the reader also treats "" as null. Setting nullValue to a string that cannot occur prevents that.
    strict_options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = (
        spark.read.schema(flat_schema(target_schema))
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(folder)
    )
    return nested_from_json(df, target_schema)
