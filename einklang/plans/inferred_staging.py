"""Stage customer feeds that have no declared mapping by inferring their mapping rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from statistics import mean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from einklang.feeds import CORE, CORE_CUSTOMERS, CUSTOMER_FEEDS
from einklang.functions.conversions import CONVERSIONS
from einklang.functions.missing import is_missing
from einklang.functions.sql import literals, quote
from einklang.jobs import job
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.mapping import MappingRule, apply_mapping
from einklang.operators.staging import get_staging_rules, stage
from einklang.plans.schema_matching import schema_match
from einklang.session import run_concurrently
from einklang.sources.inputs import read_table
from einklang.storage.warehouse import Warehouse

MAPPED_CUSTOMER = """customer_id STRING, last_name STRING, first_name STRING, date_of_birth DATE,
    street STRING, postal_code STRING, city STRING"""

# Possible source column layouts for each canonical field. Each layout maps output fields to conversions.
CANDIDATE_LAYOUTS = {
    "customer_id": [{"customer_id": "copy"}],
    "date_of_birth": [{"date_of_birth": "german_date"}, {"date_of_birth": "iso_date"}],
    "name": [
        {"last_name": "copy"},
        {"first_name": "copy"},
        {"last_name": "before_comma", "first_name": "after_comma"},
        {"last_name": "surname", "first_name": "given_names"},
        {"last_name": "given_names", "first_name": "surname"},
    ],
    "address": [
        {"street": "copy"},
        {"postal_code": "copy"},
        {"city": "copy"},
        {
            "street": "before_comma",
            "postal_code": "address_postal_code",
            "city": "address_city",
        },
    ],
}
MIN_PLAUSIBLE_SHARE = 0.05
# Values of these fields are plausible if conversion succeeds. Other fields' values must occur in the core system.
_VALUE_IDENTIFIABLE_FIELDS = ("customer_id", "date_of_birth")


@job
def schema_match_to_staging(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse | None = None,
    rules: Mapping[str, Sequence[MappingRule]] | None = None,
) -> DataFrame:
    """Infer mapping rules for the customer feeds from the schema matcher's proposals, and apply them.

    The rules are stored in ``mapping/customer_rules`` and reused. Entries in ``rules`` override a source's
    rules or add a new source, which is read from ``raw_<source>_customers``. ``mapping/gaps`` lists
    unmapped target fields and unused source columns.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    rules_table = warehouse.table("mapping/customer_rules")
    stored_rules = defaultdict(list)
    for source, *rule in rules_table.read().collect() if rules_table.exists() else ():
        stored_rules[source].append(MappingRule(*rule))
    rules = {CORE: get_staging_rules(CORE_CUSTOMERS), **stored_rules, **(rules or {})}
    sources = dict.fromkeys([*(feed.source for feed in CUSTOMER_FEEDS), *rules])
    raw = {
        source: read_table(spark, data, f"raw_{source}_customers", declared=False)
        for source in sources
    }

    if unmapped_feeds := [feed for feed in CUSTOMER_FEEDS if feed.source not in rules]:
        proposals = schema_match(
            spark, data, warehouse, [CORE_CUSTOMERS, *unmapped_feeds]
        ).collect()
        core = stage(CORE_CUSTOMERS, raw[CORE])
        tasks = [
            partial(
                infer_rules,
                raw[feed.source],
                [p for p in proposals if p.table_name == feed.table],
                core,
            )
            for feed in unmapped_feeds
        ]
        rules.update(
            zip(
                (feed.source for feed in unmapped_feeds),
                run_concurrently(spark, *tasks),
                strict=True,
            )
        )

    target_schema = StructType.fromDDL(MAPPED_CUSTOMER)
    staged = union_by_name(
        apply_mapping(raw[source], rules[source], target_schema).select(
            lit(source).alias("source"), "*"
        )
        for source in sources
    )
    rule_rows = [(source, *rule) for source in sources for rule in rules[source]]
    gap_rows = []
    for source in sources:
        mapped_fields, used_columns = (
            {rule[index] for rule in rules[source]} for index in (0, 1)
        )
        gap_rows += [
            (source, name, None)
            for name in target_schema.names
            if name not in mapped_fields
        ]
        gap_rows += [
            (source, None, name)
            for name in raw[source].columns
            if name not in used_columns
        ]
    base_ddl = "source STRING, field STRING, column STRING"
    rules_table.replace(
        constant_table(spark, rule_rows, f"{base_ddl}, conversion STRING")
    )
    warehouse.table("mapping/gaps").replace(constant_table(spark, gap_rows, base_ddl))
    return warehouse.table("staging/mapped_customers").replace(staged)


def infer_rules(
    raw: DataFrame, proposals: Sequence[Row], core: DataFrame
) -> list[MappingRule]:
    """Select the layout for each proposed column whose converted values best match the core system's.

    Layouts are selected greedily by plausible share times confidence. No column or field is used by two layouts.
    """
    layouts = [
        (
            proposal.confidence,
            [
                MappingRule(field, proposal.column_name, conversion)
                for field, conversion in layout.items()
            ],
        )
        for proposal in sorted(proposals, key=lambda proposal: proposal.column_name)
        for layout in CANDIDATE_LAYOUTS.get(proposal.canonical_field, ())
    ]
    shares = _compute_plausible_shares(
        raw, [rule for _, layout in layouts for rule in layout], core
    )
    scored_layouts = [
        (mean(shares[rule] for rule in layout), confidence, layout)
        for confidence, layout in layouts
    ]

    selected_rules: list[MappingRule] = []
    for share, _, layout in sorted(scored_layouts, key=lambda x: -x[0] * x[1]):
        has_conflict = any(
            new.field == old.field or new.column == old.column
            for new in layout
            for old in selected_rules
        )
        if share >= MIN_PLAUSIBLE_SHARE and not has_conflict:
            selected_rules += layout
    return selected_rules


def _compute_plausible_shares(
    raw: DataFrame, candidates: Sequence[MappingRule], core: DataFrame
) -> dict[MappingRule, float]:
    """Return the fraction of all rows for which each rule yields a plausible value."""
    shares = dict.fromkeys(candidates, 0.0)
    if candidates:
        stack_args = ", ".join(
            f"{index}, '{rule.field}', string({CONVERSIONS[rule.conversion](quote(rule.column))})"
            for index, rule in enumerate(candidates)
        )
        converted_values = raw.selectExpr(
            f"stack({len(candidates)}, {stack_args}) AS (rule, field, value)"
        )
        reference_values = (
            core.drop(*_VALUE_IDENTIFIABLE_FIELDS)
            .unpivot([], None, "field", "value")
            .distinct()
        )
        value_counts = (
            converted_values.groupBy("rule", "field", "value")
            .count()
            .join(
                reference_values.withColumn("familiar", lit(True)),
                ["field", "value"],
                "left",
            )
        )
        is_plausible = f"(familiar OR field IN ({literals(_VALUE_IDENTIFIABLE_FIELDS)})) AND NOT {is_missing('value')}"
        shares_df = value_counts.groupBy("rule").agg(
            expr(f"sum(if({is_plausible}, count, 0)) / sum(count)")
        )
        shares.update(
            (candidates[index], share) for index, share in shares_df.collect()
        )
    return shares
