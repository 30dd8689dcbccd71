"""Read and write text reports, partitioned by name and date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.sources.files import FileSystemClient


def write_report(df: DataFrame, folder: str, name: str, report_date: date) -> None:
    """Write the ``report`` column as text. A rerun overwrites only this report; empty input writes nothing."""
    write_reports(
        df.withColumns({"report_name": F.lit(name), "report_date": F.lit(report_date)}),
        folder,
    )


def report_location(folder: str, name: str, report_date: date | str) -> str:
    return f"{folder}/report_name={name}/report_date={report_date}"


def write_reports(df: DataFrame, folder: str) -> None:
    """Like ``write_report``, for a DataFrame that already has ``report_name`` and ``report_date`` columns."""
    (
        df.select("report", "report_name", "report_date")
        .write.partitionBy("report_name", "report_date")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .text(folder)
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per report file, with ``report_name``, ``report_date`` and the text in ``report``."""
    if not any("=" in name for name in FileSystemClient(spark).names_in(folder)):
        return spark.createDataFrame(
            [], "report_name string, report_date date, report string"
        )
    raw_df = spark.read.schema(
        "value string, report_name string, report_date date"
    ).text(folder, wholetext=True)
    return raw_df.select(
        "report_name", "report_date", F.rtrim("value", F.lit("\n")).alias("report")
    )
