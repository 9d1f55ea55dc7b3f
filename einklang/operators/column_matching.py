"""Schema matching: find corresponding columns across tables by name and content.

Each column's content is summarised as weighted features, such as trigrams, and columns are
compared by the cosine similarity of those weights. Values are never joined to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from einklang.functions import conversions
from einklang.functions.text import edit_similarity, trigrams
from einklang.operators.frames import constant_table
from einklang.operators.profiling import TextColumns
from einklang.operators.skew import join_dimension
from einklang.storage.scratch import materialize

# A value that makes up at least this share of its column is a categorical code, regardless of format.
CODE_SHARE = 0.05
# Source-independent patterns for inferring the type of other values. The first full match is used.
VALUE_TYPE_PATTERNS = {
    "date": f"{conversions.GERMAN_DATE}|{conversions.ISO_DATE}",
    "digits": "[0-9]+",
    "amount": rf"{conversions.GERMAN_AMOUNT}|-?[0-9]+\.[0-9]+",
    "identifier": r"\p{L}{1,4}[-_/]?[0-9]+",
    "email": "[^@ ]+@[^@ ]+",
}


def feature_weights(
    values: DataFrame,
    key_cols: Sequence[str],
    aspects: Mapping[str, Column],
    extra_sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum ``weight`` by column, ``aspect`` and ``feature``.

    Args:
        values: Distinct values with their ``weight``.
        key_cols: Columns that identify a value's source column.
        aspects: Maps each aspect (feature group) to an array of the value's features.
        extra_sum_cols: Additional columns to sum alongside the weight.
    """
    features = create_map(
        *(item for name, array in aspects.items() for item in (lit(name), array))
    )
    sum_cols = ["weight", *extra_sum_cols]
    return (
        values.select(
            *key_cols, *sum_cols, explode(features).alias("aspect", "features")
        )
        .select(*key_cols, *sum_cols, "aspect", explode("features").alias("feature"))
        .groupBy(*key_cols, "aspect", "feature")
        .agg(*(F.sum(col(name).cast("double")).alias(name) for name in sum_cols))
    )


def trigram_counts(values: DataFrame) -> DataFrame:
    """Return the count (``weight``) of each lower-case trigram (``feature``) per ``column_no``.

    Only the counts are shuffled, not the values.
    """
    # substr() is fastest on short strings but scans from the start, so split long ones first.
    text = lower("value")
    chunks = when(length("value") <= 64, F.array(text)).otherwise(trigrams(text))
    return (
        values.select("column_no", explode(chunks).alias("piece"))
        .selectExpr("*", "posexplode(array_repeat(0, length(piece) - 2))")
        .groupBy("column_no", expr("substr(piece, pos + 1, 3) AS feature"))
        .agg(count("*").cast("double").alias("weight"))
    )


def cosine_similarities(
    new_df: DataFrame, known_df: DataFrame, aspects: Sequence[str]
) -> DataFrame:
    """Compute the cosine similarity per aspect for each new and known column that share a feature.

    Both inputs come from :func:`feature_weights`. Any extra columns they share are also join keys.
    There may be any number of new columns, but only a few known ones.
    """
    join_keys = [
        name for name in new_df.columns if name in known_df.columns and name != "weight"
    ]
    joined = join_dimension(
        new_df, known_df.withColumnRenamed("weight", "known_weight"), join_keys, "inner"
    )
    pair_keys = [
        name
        for name in joined.columns
        if name not in ("aspect", "feature", "weight", "known_weight")
    ]
    scores = joined.groupBy(*pair_keys, "aspect").agg(
        expr("sum(weight * known_weight) AS cosine")
    )
    for df in (new_df, known_df):
        key_cols = [name for name in df.columns if name not in ("feature", "weight")]
        norms = df.groupBy(*key_cols).agg(expr("sqrt(sum(weight * weight)) AS norm"))
        scores = (
            scores.join(norms, key_cols)
            .withColumn("cosine", try_divide("cosine", "norm"))
            .drop("norm")
        )
    aspect_aggs = (
        F.max(when(col("aspect") == a, col("cosine"))).alias(a) for a in aspects
    )
    return scores.groupBy(*pair_keys).agg(*aspect_aggs)


class ColumnPairs:
    """Candidate pairs of each new table's columns with all columns of its known counterpart.

    Args:
        tables: All tables by name, with string columns only.
        counterparts: Maps each new table's name to the name of its known table.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], counterparts: Mapping[str, str]
    ):
        self.columns = TextColumns(tables)
        indexed_columns = list(enumerate(self.columns.names))
        self._known = [
            column_no
            for column_no, (table, _) in indexed_columns
            if table not in counterparts
        ]
        self._pairs = [
            (column_no, known_no, table, column, known_column)
            for column_no, (table, column) in indexed_columns
            for known_no, (known_table, known_column) in indexed_columns
            if counterparts.get(table) == known_table
        ]

    def compare(self, weights: DataFrame, aspects: Sequence[str]) -> DataFrame:
        """Return the pairs with ``name_sim`` and per-aspect cosine similarities of materialized weights."""
        weights = weights.select("column_no", "aspect", "feature", "weight")
        is_known = col("column_no").isin(self._known)
        known_weights = weights.filter(is_known).withColumnRenamed(
            "column_no", "known_no"
        )
        pairs = constant_table(
            weights.sparkSession,
            self._pairs,
            "column_no INT, known_no INT, table_name STRING, column_name STRING, known_column STRING",
        ).withColumn(
            "name_sim", edit_similarity(col("column_name"), col("known_column"))
        )
        similarities = cosine_similarities(
            weights.filter(~is_known), known_weights, aspects
        )
        return pairs.join(similarities, ["column_no", "known_no"], "left").fillna(
            0.0, list(aspects)
        )

    def by_name_and_trigrams(self) -> DataFrame:
        """Return the pairs with ``name_sim``, the trigram cosine ``value_sim`` and their mean ``score``."""
        weights = trigram_counts(self.columns.values).withColumn(
            "aspect", lit("value_sim")
        )
        pairs = self.compare(materialize(weights, "column-features"), ["value_sim"])
        return pairs.withColumn("score", expr("(name_sim + value_sim) / 2"))

    def by_spelling(self) -> DataFrame:
        """Return the pairs with a ``confidence`` in [0, 1] based on lexical similarity of names and values."""
        weights = self._weigh(trigrams(lower("value")))
        pairs = self.compare(weights, ["kind", "content"]).withColumn(
            "title", col("name_sim")
        )
        return _score_pairs(pairs, weights)

    def by_meaning(self, word_vectors: DataFrame) -> DataFrame:
        """Return the pairs with a ``confidence`` in [0, 1] based on embeddings of names and values.

        The embedding of a name or of a column's content is the weighted sum of its word vectors.

        Args:
            word_vectors: One ``vector`` per lower-case ``word``, aligned across languages.
        """
        weights = self._weigh(_normalized_words("value"))
        names = self.columns.directory().withColumn("weight", lit(1))
        name_weights = feature_weights(
            names, ["column_no"], {"title": _normalized_words("column_name")}
        )
        types, words = (
            weights.filter(f"aspect = '{a}'").select(name_weights.columns)
            for a in ("kind", "content")
        )
        vectors = word_vectors.withColumnRenamed("word", "feature")
        embeddings = (
            join_dimension(words.union(name_weights), vectors, ["feature"], "inner")
            .select(
                "column_no",
                "aspect",
                "weight",
                posexplode("vector").alias("axis", "part"),
            )
            .groupBy("column_no", "aspect", col("axis").cast("string").alias("feature"))
            .agg(expr("sum(weight * part) AS weight"))
        )
        features = materialize(embeddings.union(types), "column-features")
        return _score_pairs(
            self.compare(features, ["kind", "content", "title"]), weights
        )

    def _weigh(self, content_features: Column) -> DataFrame:
        """Compute ``kind`` and ``content`` weights, square-root scaled so frequent values do not dominate.

        The same pass over the distinct values aggregates the frequency statistics for :func:`_score_pairs`.
        """
        totals = self.columns.values.groupBy("column_no").agg(count("*").alias("total"))
        values = self.columns.value_counts().join(broadcast(totals), "column_no")
        values = values.selectExpr(
            "*", "sqrt(n) AS weight", "1 AS n_distinct", "n * ln(n) AS n_ln_n"
        )
        aspects = {"kind": _value_type(), "content": content_features}
        weights = feature_weights(
            values, ["column_no"], aspects, ["n", "n_distinct", "n_ln_n"]
        )
        return materialize(weights, "column-features")


def _normalized_words(column: str) -> Column:
    """Tokenize a string column into lower-case words, replacing every digit with 0."""
    return regexp_extract_all(
        regexp_replace(lower(column), "[1-9]", "0"), lit(r"\p{L}+|0+"), 0
    )


def _score_pairs(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Combine the ``kind``, ``content`` and ``title`` similarities into a confidence score.

    Columns must share a value type. Their frequency distribution (uniqueness and entropy) is weighted
    equally with content, as it distinguishes primary from foreign keys and one code list from another.
    """
    profile = (
        weights.filter("aspect = 'kind'")
        .groupBy("column_no")
        .agg(
            expr("sum(n_distinct) / sum(n) AS uniqueness"),
            expr("ln(sum(n)) - sum(n_ln_n) / sum(n) AS entropy"),
        )
    )
    known_profile = profile.toDF("known_no", "known_uniqueness", "known_entropy")
    distribution_sim = """(1 - abs(uniqueness - known_uniqueness))
        * (least(entropy, known_entropy) + 0.1) / (greatest(entropy, known_entropy) + 0.1)"""
    confidence = f"kind * (0.4 * content + 0.4 * {distribution_sim} + 0.2 * title)"
    profiled = pairs.join(profile, "column_no", "left").join(
        known_profile, "known_no", "left"
    )
    return profiled.withColumn(
        "confidence", expr(f"least(greatest({confidence}, 0), 1)")
    )


def select_best_match(pairs: DataFrame, score_col: str, *group_cols: str) -> DataFrame:
    """Select the highest-scoring ``known_column`` for each new column, breaking ties by ascending name."""
    best = F.min(struct(-col(score_col), "known_column", score_col)).alias("best")
    key_cols = [*group_cols, "table_name", "column_name"]
    return (
        pairs.groupBy(*key_cols)
        .agg(best)
        .select(*key_cols, "best.known_column", f"best.{score_col}")
    )


def _value_type() -> Column:
    """Infer the type of a ``value`` that occurs ``n`` times out of ``total``, as a one-element array."""
    when_clauses = " ".join(
        f"WHEN {conversions.full_match('value', pattern)} THEN '{value_type}'"
        for value_type, pattern in VALUE_TYPE_PATTERNS.items()
    )
    return expr(
        f"array(CASE WHEN n >= {CODE_SHARE}D * total THEN 'code' {when_clauses} ELSE 'text' END)"
    )
