"""Distribution drift between newly delivered and previously loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from einklang.feeds import CONTRACT_FEEDS, SOURCES
from einklang.functions.conversions import CATEGORIES, STATUSES
from einklang.functions.sql import literals
from einklang.jobs import job
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.numbering import BLOCK_ROWS, number_rows, with_running_total
from einklang.operators.staging import stage_all
from einklang.sources.deliveries import filter_accepted, parse_deliveries
from einklang.sources.inputs import read_deliveries, read_raw

# Encode each field as an integer, preserving sort order for the ordered fields.
_ORDERED_FIELD_EXPRS = {"start_date": "unix_date(start_date)", "amount": "amount * 100"}
_CATEGORICAL_FIELD_EXPRS = {
    "category": f"array_position(array({literals(CATEGORIES)}), category)",
    "status": f"array_position(array({literals(STATUSES)}), status)",
}


@job
def delivery_drift(spark: SparkSession, data: str) -> DataFrame:
    """Measure distribution drift between delivered and loaded contracts per source and field.

    ``distance`` ranges from 0 to 1: the exact Kolmogorov-Smirnov statistic for dates and amounts, and the
    total variation distance for categorical fields. Nulls are excluded and reported as null rates.
    """
    field_exprs = _ORDERED_FIELD_EXPRS | _CATEGORICAL_FIELD_EXPRS
    group_cols = ["source", "field_name"]
    new_tables = {
        f: filter_accepted(parse_deliveries(f, read_deliveries(spark, data, f.source)))
        for f in CONTRACT_FEEDS
    }
    datasets = {False: read_raw(spark, data, CONTRACT_FEEDS), True: new_tables}
    staged_df = union_by_name(
        stage_all(tables).withColumn("is_new", lit(is_new))
        for is_new, tables in datasets.items()
    )
    stack_args = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in field_exprs.items()
    )
    counts_df = (
        staged_df.selectExpr(
            "source",
            "is_new",
            f"stack({len(field_exprs)}, {stack_args}) AS (field_name, value)",
        )
        .groupBy(*group_cols, "value")
        .agg(
            F.expr("count_if(NOT is_new) AS loaded"),
            F.expr("count_if(is_new) AS delivered"),
        )
    )
    counts_df = number_rows(counts_df, [*group_cols, "value"]).rows
    totals_df = counts_df.groupBy(*group_cols).agg(
        *(F.sum(side).alias(f"n_{side}") for side in ("loaded", "delivered")),
        *(
            F.expr(f"sum(if(value IS NULL, 0, {side})) AS {side}_known")
            for side in ("loaded", "delivered")
        ),
    )

    # Scale the differences in proportions by their common denominator so that their sums are exact.
    diff_expr = "loaded * CAST(delivered_known AS DECIMAL(18)) - delivered * CAST(loaded_known AS DECIMAL(18))"
    diffs_df = counts_df.filter("value IS NOT NULL").join(
        broadcast(totals_df), group_cols
    )
    diffs_df = diffs_df.selectExpr(
        *group_cols,
        "ordinal",
        f"ordinal DIV {BLOCK_ROWS} AS block",
        f"{diff_expr} AS gap",
    )
    # Each field's differences sum to zero, so a global running total needs no reset between fields.
    distances_df = (
        with_running_total(diffs_df, "gap", "lead", block="block", order="ordinal")
        .groupBy(*group_cols)
        .agg(
            F.expr("double(max(abs(lead))) AS ordered"),
            F.expr("double(sum(abs(gap))) / 2 AS coded"),
        )
    )
    source_fields_df = constant_table(
        spark,
        [(source, name) for source in SOURCES for name in field_exprs],
        "source STRING, field_name STRING",
    )
    distance_expr = (
        f"if(field_name IN ({literals(_ORDERED_FIELD_EXPRS)}), ordered, coded)"
    )
    return (
        source_fields_df.join(totals_df, group_cols, "left")
        .fillna(0)
        .join(distances_df, group_cols, "left")
        .selectExpr(
            *group_cols,
            "n_loaded",
            "n_delivered",
            "try_divide(n_loaded - loaded_known, n_loaded) AS loaded_null_share",
            "try_divide(n_delivered - delivered_known, n_delivered) AS delivered_null_share",
            f"try_divide({distance_expr}, double(loaded_known) * delivered_known) AS distance",
        )
    )
