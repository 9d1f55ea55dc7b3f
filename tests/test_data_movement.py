"""Test the operators' shuffle volume, I/O and peak memory usage. All rows are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import col, expr

from einklang.operators import (
    blocking,
    components,
    matching,
    similar_texts,
    skew,
    versions,
)
from einklang.operators.frames import constant_table
from einklang.plans import consolidation, entities, register
from einklang.storage.scratch import materialize
from tests.awkward_tables import build_empty_tables
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    shuffle_write_bytes,
    stages_run,
    write_input_tables,
)

SKEWED_SCHEMA = "record_id INT, name INT, day INT, place INT"
TWO_FIELD_BLOCKING = blocking.Blocking(
    {"a": ["day", "place"], "b": ["name", "day"], "c": ["name", "place"]}, 4
)
PAIR_COLUMNS = ("type_no", "left.record_id AS one", "right.record_id AS other")


def customers(spark, num_records, num_persons):
    """Generate clean records that cycle through ``num_persons`` persons with no attribute values in common."""
    person_expr = f"id % {num_persons}"
    return spark.range(num_records, numPartitions=1).selectExpr(
        "lpad(id, 6, '0') AS record_id",
        "'s' AS source",
        *(
            f"md5('{name}' || {person_expr}) AS {name}"
            for name in ("last_name", "first_name", "city", "street")
        ),
        f"date_from_unix_date(int({person_expr})) AS date_of_birth",
        f"string({person_expr}) AS postal_code",
    )


def make_same_name_records(spark, num_records):
    """Generate clean records of distinct persons, in groups of twenty that share only their name."""
    name_col = expr("sha2(string(int(record_id) DIV 20), 512)")
    columns = {
        "last_name": name_col,
        "first_name": name_col,
        "customer_id": col("record_id"),
    }
    return customers(spark, num_records, num_records).withColumns(columns)


def make_skewed_records():
    """Generate (id, name, day, place) rows with nulls, blocks near the size limit, a hot name and an oversized block."""
    rng = random.Random(8)
    names = [None, *range(150), *[-1] * 80]
    values = [None, *range(70)]
    keys = [
        (rng.choice(names), rng.choice(values), rng.choice(values)) for _ in range(900)
    ]
    return [
        (record_id, *key) for record_id, key in enumerate(keys + [(-2, 0, 0)] * 1_000)
    ]


def brute_force_pairs(records, target_ids):
    blocks = defaultdict(list)
    for record_id, name, day, place in records:
        for type_no, key in enumerate([(day, place), (name, day), (name, place)]):
            if None not in key:
                blocks[type_no, key].append(record_id)
    eligible_blocks = [
        (type_no, ids)
        for (type_no, _), ids in blocks.items()
        if len(ids) <= 4 and target_ids & {*ids}
    ]
    return [
        (type_no, *pair)
        for type_no, ids in eligible_blocks
        for pair in combinations(ids, 2)
    ]


def max_rows_per_task(stages):
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


def test_dissimilar_texts_shuffle_few_bytes_per_band(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(similar_texts, "LANE_ENTRIES", 50_000, raising=False)
    texts_df = spark.range(20_000).selectExpr(
        "id", "md5(string(id % 19900)) || repeat('!', int(id >= 19900)) AS text"
    )
    with stages_run(spark) as stages:
        pairs = to_sorted_rows(similar_texts.find_similar_pairs(texts_df, 0.8))
    assert sorted(pair[:2] for pair in pairs) == [(n, n + 19_900) for n in range(100)]
    assert shuffle_write_bytes(stages) < 550 * 20_000


def test_unchanged_entities_keep_their_number_without_shuffle(spark, as_if_large):
    assignments = [
        ("a", 0, "x"),
        ("b", 0, "x"),
        ("c", 0, "y"),
        ("d", 1, "x"),
        ("e", 2, None),
        ("f", None, "z"),
    ]
    assignments += [("g", 3, "w"), ("h", 3, None), ("i", None, "w")]
    affected_df = constant_table(
        spark, assignments, "customer_id STRING, previous BIGINT, entity_id STRING"
    )
    long_id_expr = "sha2(string(id), 512) || sha2(string(-id), 512)"
    unchanged_df = spark.range(4, 5_000).selectExpr(long_id_expr, "id", "string(id)")
    records_df = affected_df.union(unchanged_df).selectExpr("'s' AS source", "*")
    with stages_run(spark) as stages:
        changes_df, retired_df = register._renumber(
            records_df, constant_table(spark, [(6_000,)], "number BIGINT")
        )
        changed_rows = to_sorted_rows(
            changes_df.filter("NOT number <=> previous").select("customer_id", "number")
        )
    assert changed_rows == [
        ("c", 6_001),
        ("d", 0),
        ("e", None),
        ("f", 6_002),
        ("h", None),
        ("i", 3),
    ]
    assert (
        to_sorted_rows(retired_df) == [(1, 0), (2, None)]
        and changes_df.count() == records_df.count()
    )
    assert shuffle_write_bytes(stages) < 200 * 5_000


def test_renumbering_limits_scans_of_unchanged_entities(spark, as_if_large):
    entity_expr = "CASE id % 100 WHEN 1 THEN id - 1 WHEN 2 THEN NULL ELSE id END"
    records_df = spark.range(10_000).selectExpr(
        "'s' AS source",
        "string(id) AS customer_id",
        "if(id % 100 = 3, NULL, id) AS previous",
        f"string({entity_expr}) AS entity_id",
    )
    with stages_run(spark) as stages:
        _, retired_df = register._renumber(
            records_df, constant_table(spark, [], "number BIGINT")
        )
    assert retired_df.count() == 200
    assert sum(stage.inputRecords() for stage in stages) < 9 * 10_000


def test_renumbering_matches_reference_with_nulls_and_duplicates(spark, as_if_large):
    rng = random.Random(5)
    numbers = [*[None] * 40, *range(200)]
    entity_ids = [*[None] * 40, *map(str, range(200))]
    rows = [(str(n), rng.choice(numbers), rng.choice(entity_ids)) for n in range(300)]
    rows += rows[:30]
    entities_by_number = {
        old: [e for _, n, e in rows if n == old and e]
        for _, old, _ in rows
        if old is not None
    }
    successors = {
        old: max(sorted(ids), key=ids.count, default=None)
        for old, ids in entities_by_number.items()
    }
    number_by_entity = {
        successors[old]: old
        for old in sorted(successors, reverse=True)
        if successors[old]
    }
    new_entities = sorted(
        {entity for *_, entity in rows if entity} - {*number_by_entity}
    )
    number_by_entity |= {
        entity: number
        for number, entity in enumerate(new_entities, max(successors) + 1)
    }
    retired = {
        old: number_by_entity.get(entity)
        for old, entity in successors.items()
        if number_by_entity.get(entity) != old
    }

    records_df = constant_table(
        spark, rows, "customer_id STRING, previous BIGINT, entity_id STRING"
    )
    empty_retired_df = constant_table(spark, [], "number BIGINT")
    changes_df, retired_df = register._renumber(
        records_df.selectExpr("'s' AS source", "*"), empty_retired_df
    )
    expected = [
        (customer_id, old, number_by_entity.get(entity), old in retired)
        for customer_id, old, entity in rows
    ]
    assert_same_rows(
        changes_df.selectExpr(
            "customer_id", "previous", "number", "is_retired IS TRUE"
        ),
        expected,
    )
    assert_same_rows(retired_df, [*retired.items()])


def test_unique_unreplaced_rows_are_not_shuffled(spark, as_if_large):
    numbers_df = spark.range(20_100).selectExpr("id % 20000 AS n")
    key_expr = "if(n % 1000 = 0, NULL, string(n)) AS key"
    existing_df = numbers_df.selectExpr(key_expr, "sha2(string(n), 512) AS text", "n")
    incoming_df = spark.range(50, 30_000, 60).selectExpr(
        "nullif(string(id), '110') AS key"
    )
    with stages_run(spark) as stages:
        actual = versions.exclude_replaced_rows(
            versions.drop_exact_duplicates(existing_df, "key"), incoming_df, "key"
        ).toArrow()
    assert_same_rows(
        actual, existing_df.distinct().join(incoming_df, "key", "left_anti")
    )
    assert shuffle_write_bytes(stages) < 40 * 20_000


def test_connected_components_processes_large_partition_in_chunks(spark, monkeypatch):
    local_roots = components._local_roots

    def local_roots_with_size_limit(chunk):
        if sum(batch.num_rows for batch in chunk) > 110_000:
            raise MemoryError("too many edges at once")
        return local_roots(chunk)

    monkeypatch.setattr(components, "_local_roots", local_roots_with_size_limit)
    edges_df = (
        spark.range(300_000, numPartitions=1)
        .filter("id % 7 < 6")
        .selectExpr("id", "id + 1")
    )
    components_df = components.connected_components(edges_df)
    assert to_sorted_rows(
        components_df.selectExpr("count(*)", "every(component = node - node % 7)")
    ) == [(300_001, True)]


def test_unmatched_records_are_not_shuffled(spark, as_if_large, monkeypatch):
    records_df = customers(spark, 10_000, 10_000).selectExpr(
        "*", "record_id AS customer_id"
    )
    linked_df = records_df.filter("record_id LIKE '%00'").selectExpr(
        "record_id", "'000000' AS entity_id"
    )
    monkeypatch.setattr(entities, "resolve", lambda *_: (records_df, linked_df))
    with stages_run(spark) as stages:
        joined = entities.linked_records(
            spark, "", ["last_name", "first_name", "city"]
        ).toArrow()
    assert_same_rows(
        joined,
        records_df.join(linked_df, "record_id", "left").select(*joined.schema.names),
    )
    assert shuffle_write_bytes(stages) < 20 * 10_000


def test_pairing_tasks_scale_with_record_count_without_map_side_sort(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocking, "RECORDS_PER_TASK", 500, raising=False)
    for count in (5_000, 20_000):
        with stages_run(spark) as stages:
            assert (
                len(
                    matching.find_matches(customers(spark, count, count - 10)).collect()
                )
                == 4 * 10
            )
        map_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
        pairing_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
        assert pairing_stage.numTasks() >= count / 500
        assert map_stage.peakExecutionMemory() == 0


def test_hot_name_is_fully_paired_and_oversized_block_is_not_shuffled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocking, "HOT_RECORDS", 60)
    records = make_skewed_records()
    with stages_run(spark) as stages:
        pairs_df = TWO_FIELD_BLOCKING.meetings(
            constant_table(spark, records, SKEWED_SCHEMA)
        )
        assert_same_rows(
            pairs_df.selectExpr(*PAIR_COLUMNS),
            brute_force_pairs(records, {*range(len(records))}),
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2.5 * 900


def test_incremental_blocking_of_large_batch_uses_single_shuffle(spark, as_if_large):
    records = make_skewed_records()
    records_df = constant_table(spark, records, SKEWED_SCHEMA)
    with stages_run(spark) as stages:
        pairs_df = TWO_FIELD_BLOCKING.meetings(
            records_df, around=records_df.filter("record_id % 5 = 0")
        )
        assert_same_rows(
            pairs_df.selectExpr(*PAIR_COLUMNS),
            brute_force_pairs(records, {*range(0, len(records), 5)}),
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * len(records)


def test_same_name_pairs_are_not_shuffled(spark, as_if_large):
    with stages_run(spark) as stages:
        pairs = to_sorted_rows(
            matching.BLOCKING.pairs(
                matching.with_match_keys(make_same_name_records(spark, 1_000))
            )
        )
    blocks = (
        [f"{n:06d}" for n in range(start, start + 20)] for start in range(0, 1_000, 20)
    )
    assert pairs == [
        (*pair, ["full_name"]) for ids in blocks for pair in combinations(ids, 2)
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) == 2 * 1_000


def test_candidate_pairs_are_unique_despite_duplicate_keys_and_ids(spark, as_if_large):
    records = make_skewed_records()
    records += records[:50] + [(n + 5_000, *key) for n, *key in records[30:90]]
    records += [(7_000, 500, 500, 1), (7_000, 500, 2, 500), (7_001, 500, 500, 500)]
    keys_by_pair = defaultdict(set)
    for type_no, *pair in brute_force_pairs(
        records, {record_id for record_id, *_ in records}
    ):
        keys_by_pair[min(pair), max(pair)].add("abc"[type_no])
    pairs_df = TWO_FIELD_BLOCKING.pairs(constant_table(spark, records, SKEWED_SCHEMA))
    assert_same_rows(
        pairs_df,
        [(*pair, sorted(key_names)) for pair, key_names in keys_by_pair.items()],
    )


def test_join_and_aggregation_tasks_scale_with_contract_count(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    members_df = spark.range(4_000).selectExpr(
        "'source_b' AS source",
        "'B-' || id AS customer_id",
        "string(id % 3990) AS entity_id",
    )
    monkeypatch.setattr(
        consolidation, "entity_members", lambda *_: materialize(members_df, "members")
    )
    contracts = [(n, n % 3_990) for n in range(4_000)] + [
        (20, amount) for amount in range(5_000, 9_000)
    ]
    rows = [
        (f"BV-{n}", f"B-{customer}", "2020-01-01", "TYPA", 1.0 + amount, "active")
        for n, (customer, amount) in enumerate(contracts)
    ]
    data_dir = write_input_tables(
        tmp_path, build_empty_tables() | {"raw_source_b_contracts": rows}
    )
    with stages_run(spark) as stages:
        actual = to_sorted_rows(
            consolidation.duplicate_contracts(spark, data_dir).select(
                "entity_id", "contract_refs"
            )
        )
    assert actual == [
        (str(n), sorted(f"source_b:BV-{m}" for m in (n, n + 3_990))) for n in range(10)
    ]
    assert max_rows_per_task(stages) <= 250


def test_entity_resolution_tasks_scale_with_record_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(blocking, "RECORDS_PER_TASK", 100)
    records_df = customers(spark, 4_000, 2_000)
    with stages_run(spark) as stages:
        resolved = to_sorted_rows(
            matching.with_entity_id(
                records_df.select("record_id"), matching.link_by_rule(records_df)
            )
        )
    assert resolved == [(f"{n:06d}", f"{n % 2_000:06d}") for n in range(4_000)]
    assert max_rows_per_task(stages) <= 2 * 100


def test_existing_entities_without_new_links_are_not_shuffled(spark, as_if_large):
    entity_expr = "if(id < 4, string(id - id % 2), sha2(string(id), 512) || sha2(string(-id), 512))"
    existing_df = spark.range(10_000).selectExpr(
        "string(id) AS record_id", f"{entity_expr} AS entity_id"
    )
    incoming_df = constant_table(
        spark, [("bridge",), ("single",), ("7",)], "record_id STRING"
    )
    links_df = constant_table(
        spark, [("1", "bridge"), ("3", "bridge")], "one STRING, other STRING"
    )
    with stages_run(spark) as stages:
        changes = to_sorted_rows(
            entities._reassign_entities(existing_df, incoming_df, links_df)
        )
    assert changes == [
        ("2", "0", "2"),
        ("3", "0", "2"),
        ("bridge", "0", None),
        ("single", "single", None),
    ]
    assert shuffle_write_bytes(stages) < 30 * 10_000


def test_deduplication_tasks_scale_with_key_count(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000, raising=False)
    key_expr = "CASE WHEN id < 20100 THEN string(id % 20000) WHEN id < 40000 THEN 'hot' END AS key"
    input_df = spark.range(60_000, numPartitions=2).selectExpr(
        key_expr, "'x' AS name", "1 AS day"
    )
    with stages_run(spark) as stages:
        deduplicated = versions.drop_exact_duplicates(input_df, "key").toArrow()
    assert_same_rows(deduplicated, input_df.distinct())
    assert max_rows_per_task(stages) <= 1_000
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 20_100
