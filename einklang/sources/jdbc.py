"""Read and write raw tables in a relational database. The JDBC driver must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

# Maximum number of concurrent database connections (one per task).
NUM_CONNECTIONS = 16


def build_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build partition predicates from ascending string boundaries. Each row matches exactly one."""
    quoted_bounds = ["'" + boundary.replace("'", "''") + "'" for boundary in boundaries]
    if not quoted_bounds:
        return ["1 = 1"]
    return [
        f"{column} IS NULL OR {column} < {quoted_bounds[0]}",
        *(
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(quoted_bounds)
        ),
        f"{column} >= {quoted_bounds[-1]}",
    ]


def read_database_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read a table in parallel, range-partitioned on its first column with database-computed boundaries."""
    partition_col = (
        '"' + spark.read.jdbc(url, table).columns[0].replace('"', '""') + '"'
    )
    ntile_query = f"SELECT {partition_col} AS id, ntile({NUM_CONNECTIONS}) OVER (ORDER BY {partition_col}) AS part FROM {table}"
    bounds_query = (
        f"(SELECT part, min(id) AS id FROM ({ntile_query}) parts GROUP BY part) starts"
    )
    boundaries = [
        boundary
        for _, boundary in sorted(spark.read.jdbc(url, bounds_query).dropna().collect())
    ]
    return spark.read.jdbc(
        url, table, predicates=build_range_predicates(partition_col, boundaries[1:])
    )


def refresh_database_table(df: DataFrame, url: str, table: str) -> None:
    """Truncate and reload a database table, preserving any views that depend on it.

    Unlike a warehouse table refresh, this is not atomic: each task commits independently.
    """
    df.write.options(truncate=True, numPartitions=NUM_CONNECTIONS).jdbc(
        url, table, mode="overwrite"
    )
