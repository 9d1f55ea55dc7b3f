"""Read pretrained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.vec`` text files and deduplicate to one ``vector`` per lowercase ``word``.

    Each line holds a word and its vector components; the header line with two counts is skipped.
    Pass aligned vector files for several languages to compare words across them.
    """
    lines_df = spark.read.text(path).selectExpr("split(trim(value), ' ') AS parts")
    vectors_df = lines_df.filter("size(parts) > 2").selectExpr(
        "lower(parts[0]) AS word",
        "CAST(slice(parts, 2, size(parts)) AS ARRAY<FLOAT>) AS vector",
    )
    return vectors_df.groupBy("word").agg(F.max("vector").alias("vector"))
