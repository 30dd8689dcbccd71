"""Synthetic text generation and helpers for the corpus tests."""

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size key row draw count score label part group block rule verdict host root copies position".split()

SYLLABLES = {
    "aa": "ka ri mo su ne ta yo ki na shi".split(),
    "bb": "sch ein ber ung ach keit ver ü lich pf".split(),
    "cc": "ción ña que ado los mente es ra ol ía".split(),
}


def prose(rng: random.Random, words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def create_test_df(spark, rows, schema: str, partitions: int = 2):
    """Create a DataFrame that is readable without Python workers, with extra columns to expose name collisions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    df = spark.createDataFrame(pa.table(columns), schema).coalesce(partitions)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMNS
            if name not in column_names
        }
    )


def documents(spark, texts, partitions: int = 2):
    return create_test_df(
        spark, list(enumerate(texts)), "doc_id long, text string", partitions
    )


def reference_connected_components(nodes, edges) -> dict:
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return roots


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
