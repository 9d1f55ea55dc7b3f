"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from einklang.operators.frames import constant_table

_SYLLABLES = "ba ke li mo nu ra se ti vo zu dan fer gil hom".split()
_STOP_WORDS = "the of and a to in is on".split()
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "size score row key node copies words site cell digest ids votes entry content".split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "﻿Über alles 😀 é ́x\x00y\x1cz\x85 <|endoftext|> it's 1234",
    "a b c a b c\na b c a b c\n\n \na b c a b c",
    "x" * 50_000,
    prose(1, 30_000),
]
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, ["web", None, "Web"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, prose(2), "web"),
    (None, None, None),
    (-(2**62), prose(3), ""),
    (50, prose(4), "web"),
    (50, prose(4), "web"),
    (50, prose(5), "books"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with extra columns to expose name collisions."""
    df = constant_table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id BIGINT, text STRING, source STRING",
    )
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return constant_table(spark, rows, "doc_id BIGINT, label INT")


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    data = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column], strict=True))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
