"""Synthetic text, edge-case inputs and shared helpers for the LLM operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni mu ha".split(),
    "bb": "bro zel wyn dor gef lox vep sor".split(),
    "cc": "ché qué çon èlle oix jau fié gué".split(),
    "dd": "да не ро ми ку ло ст ве".split(),
}

# The operators' output and intermediate column names, which may collide with a caller's columns.
CLASHING_NAMES = """
    bucket cell component_id contaminated count digest document features fingerprint fold form item_ids keeper kept
    label lang_pred line line_no margin n_hit n_removed n_words node part place probability root score spans strength
    toxic turns weight words
""".split()


def words(count: int, seed: object, language: str = "aa") -> list[str]:
    """Generate seeded random words in the given synthetic language."""
    rng = random.Random(f"{seed}{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def prose(count: int, seed: object, language: str = "aa") -> str:
    return " ".join(words(count, seed, language))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_NAMES})


def by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
