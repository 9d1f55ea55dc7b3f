"""Check that sketches and the similarity search stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from einklang.operators.profiling import (
    TextColumns,
    distinct_estimates,
    frequent_values,
)
from einklang.plans import common_sql, overlap, pairs, portfolio, profiling
from einklang.plans.cleaning_sql import CLEAN_CONTRACTS, CLEAN_CUSTOMERS
from einklang.plans.overlap_sql import identities_sql
from einklang.plans.profiling_sql import COLUMN_PROFILE, RAW_COLUMN_VALUES
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, tables):
    exact = run_sql(COLUMN_PROFILE, tables).select([0, 1, 2, 3])
    approx_df = profiling.approx_column_distincts(spark, tables)
    for (*expected, exact_count), (*actual, estimate) in zip(
        to_sorted_rows(exact), to_sorted_rows(approx_df), strict=True
    ):
        assert expected == actual and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_frequent_values(spark, tables):
    query = f"""SELECT *, count(*), sum(count(*)) OVER (PARTITION BY table_name, column_name)
                FROM ({RAW_COLUMN_VALUES}) WHERE value IS NOT NULL GROUP BY 1, 2, 3"""
    exact = {row[:3]: row[3:] for row in to_sorted_rows(run_sql(query, tables))}
    approx = {
        row[:3]: row[3:]
        for row in to_sorted_rows(profiling.approx_frequent_values(spark, tables))
    }
    assert {
        value for value, (n, total) in exact.items() if 100 * n >= total
    } <= approx.keys()
    for value, (estimate, n_values) in approx.items():
        n, total = exact[value]
        assert n_values == total and 200 * n >= total >= 200 * abs(estimate - n)


def test_sketches_stay_accurate_at_high_cardinality_and_with_duplicated_input(spark):
    df = spark.range(600_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE string(id) END AS v"
    )
    columns = TextColumns({"once": df, "twice": df.union(df).coalesce(1)})
    original_estimate, duplicated_estimate = (
        row[-1] for row in to_sorted_rows(distinct_estimates(columns))
    )
    assert original_estimate == duplicated_estimate == pytest.approx(591_602, rel=0.03)
    assert [row[2] for row in to_sorted_rows(frequent_values(columns))] == [
        "often",
        "often",
    ]


def test_amount_quantiles(spark, tables):
    query = f"""SELECT source, coalesce(category, 'unknown'), list(amount ORDER BY amount)
                FROM ({CLEAN_CONTRACTS}) WHERE amount IS NOT NULL GROUP BY 1, 2"""
    groups = {row[:2]: row[2] for row in to_sorted_rows(run_sql(query, tables))}
    quantiles = sorted(portfolio.approx_amount_quantiles(spark, tables).collect())
    assert len(quantiles) == 5 * len(groups)
    assert all(
        low.amount <= high.amount
        for low, high in pairwise(quantiles)
        if low[:2] == high[:2]
    )
    for source, category, percent, n, amount in quantiles:
        amounts = groups[source, category]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert n == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - (0.005 * n + 1)
            <= n * percent / 100
            <= max_rank + (0.005 * n + 1)
        )


def test_source_overlap(spark, tables):
    rows = to_sorted_rows(run_sql(identities_sql(CLEAN_CUSTOMERS), tables))
    estimates = overlap.approx_source_overlap(spark, tables).collect()
    assert len(estimates) == 3
    for row in estimates:
        left, right = ({r[2:] for r in rows if r[0] == source} for source in row[:2])
        assert abs(row.approx_left - len(left)) <= 0.03 * len(left) + 2
        assert abs(row.approx_right - len(right)) <= 0.03 * len(right) + 2
        assert (
            abs(row.approx_shared - len(left & right)) <= 0.03 * len(left | right) + 2
        )
        assert 0 <= row.approx_shared <= min(row.approx_left, row.approx_right)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"], indirect=True)
def test_similar_customers_against_brute_force(spark, tables):
    text_expr = " || ' ' || ".join(
        ["first_name", "last_name", "date_of_birth", "postal_code", "city"]
    )
    query = f"""
        WITH sets AS (
            SELECT record_id, list_distinct({common_sql.trigrams("text")}) AS trigrams
            FROM (SELECT record_id, lower({text_expr}) AS text FROM ({CLEAN_CUSTOMERS}))
        ), entries AS (SELECT record_id, len(trigrams) AS n, unnest(trigrams) AS trigram FROM sets)
        SELECT l.record_id AS one, r.record_id AS other, count(*) / (l.n + r.n - count(*)) AS jaccard
        FROM entries l JOIN entries r USING (trigram) WHERE one < other
        GROUP BY one, other, l.n, r.n HAVING jaccard >= 0.8"""
    exact_pairs = set(to_sorted_rows(run_sql(query, tables)))
    approx_pairs = to_sorted_rows(pairs.approx_similar_customers(spark, tables))
    assert len(approx_pairs) == len(set(approx_pairs)) >= int(0.95 * len(exact_pairs))
    assert (
        {pair for pair in exact_pairs if pair[2] == 1}
        <= set(approx_pairs)
        <= exact_pairs
    )
