"""Tests for the trained matchers, evaluated on held-out persons."""

from __future__ import annotations

import json
import random
from itertools import combinations
from pathlib import Path

import pytest

from einklang import feeds
from einklang.operators import blocking, matching
from einklang.plans.cleaning_sql import CLEAN_CUSTOMERS
from einklang.plans.pairs_sql import CANDIDATE_PAIRS
from einklang.storage.folders import Folder
from tests.support import to_sorted_rows, run_sql, write_input_tables


def read_labels(input_dir):
    return to_sorted_rows(run_sql("FROM customer_labels", input_dir))


def read_held_out_labels(input_dir):
    return {
        f"{source}:{customer_id}": person_id
        for customer_id, source, person_id in read_labels(input_dir)
        if int(person_id[-1]) % 2
    }


def load_saved_matcher(spark, warehouse, name):
    folder = warehouse.releases(f"models/{name}").current_folder()
    return json.loads(Folder(spark, folder).read_text("matcher.json"))


def write_customer_labels(input_dir, labels, folder):
    for feed in feeds.CUSTOMER_FEEDS:
        (folder / f"{feed.table}.parquet").symlink_to(
            Path(input_dir) / f"{feed.table}.parquet"
        )
    return write_input_tables(folder, {"customer_labels": labels})


def test_tiling_generates_each_pair_in_oversize_blocks_once(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocking, "TILE_RECORDS", 4)
    records_df = spark.range(62).selectExpr(
        "id record_id", "id % 2 half", "id % 3 third", "-id form"
    )
    oversize_blocks = blocking.Blocking(
        {"half": ["half"], "third": ["third"]}, max_block=20
    ).crowds(records_df, ["form"])
    pairs = to_sorted_rows(blocking.generate_tiled_pairs(oversize_blocks, "form"))
    expected = [
        (a, b)
        for a, b in combinations(range(62), 2)
        if a % 2 == b % 2 or a % 3 == b % 3 < 2
    ]
    assert sorted(tuple(sorted(pair[:2])) for pair in pairs) == expected
    assert all(
        (left_value, right_value) == (-left_id, -right_id)
        for left_id, right_id, left_value, right_value in pairs
    )
