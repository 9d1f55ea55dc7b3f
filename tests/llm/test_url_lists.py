"""Test validity intervals and compare the as-of join with a changelog replay. All URLs are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import timestamp_seconds, unix_seconds

from einklang.llm.url_lists import ACTIONS, apply_url_list, build_validity_intervals
from einklang.operators.frames import constant_table
from tests.llm.samples import with_clashing_columns
from tests.support import assert_same_rows

CHANGES = [
    ("Bad.example", 10, "block", "spam"),
    ("bad.example.", 15, "block", "spam"),
    ("http://bad.example/", 20, "remove", None),
    ("bad.example", 30, "remove", None),
    ("bad.example", 30, "block", "adult"),
    ("bad.example/wiki", 12, "allow", None),
    ("ok.bad.example", 40, "allow", None),
    (None, 1, "block", None),
    ("", 1, "block", None),
    ("good.example", None, "block", None),
    ("good.example", 1, "shrug", None),
    ("good.example", 1, None, None),
]


def intervals(spark, changes):
    changes_df = constant_table(
        spark, changes, "pattern STRING, second INT, action STRING, category STRING"
    )
    return build_validity_intervals(
        with_clashing_columns(changes_df).withColumn(
            "dated", timestamp_seconds("second")
        )
    )


def make_captures(spark, rows):
    df = constant_table(spark, rows, "url STRING, second INT")
    return with_clashing_columns(df).withColumn(
        "fetched_at", timestamp_seconds("second")
    )


def test_builds_validity_intervals_from_changes(spark):
    intervals_df = intervals(spark, CHANGES).select(
        "pattern",
        unix_seconds("valid_from"),
        unix_seconds("valid_to"),
        "action",
        "category",
    )
    expected = [
        ("bad.example", 10, 20, "block", "spam"),
        ("bad.example", 30, None, "block", "adult"),
        ("bad.example/wiki", 12, None, "allow", None),
        ("ok.bad.example", 40, None, "allow", None),
    ]
    assert_same_rows(intervals_df, expected)


def test_captures_match_entries_valid_at_fetch_time(spark):
    expected = [
        ("http://bad.example/", 9, None, False),
        ("http://bad.example/", 10, "bad.example", True),
        ("http://bad.example/", 10, "bad.example", True),
        ("http://bad.example/", 20, None, False),
        ("HTTPS://good.example@WWW.Bad.Example.:8080?x=/wiki", 30, "bad.example", True),
        ("http://bad.example//wiki/page#top", 12, "bad.example/wiki", False),
        ("http://bad.example/wikipedia", 12, "bad.example", True),
        ("http://ok.bad.example/", 39, "bad.example", True),
        ("http://ok.bad.example/", 40, "ok.bad.example", False),
        (
            "http://" + "a." * 5_000 + "bad.example" + "/b" * 5_000,
            50,
            "bad.example",
            True,
        ),
        ("http://notbad.example/bad.example", 50, None, False),
        ("http://good.example/", 50, None, False),
        ("http://bad.example/", None, None, False),
        ("no url at all", 50, None, False),
        ("", 50, None, False),
        (None, 50, None, False),
    ]
    captures_df = make_captures(spark, [row[:2] for row in expected])
    result_df = apply_url_list(captures_df, intervals(spark, CHANGES))
    assert sorted(result_df.columns) == sorted([*captures_df.columns, "blocked"])
    assert_same_rows(
        result_df.select("url", "second", "entry.pattern", "blocked"), expected
    )


def test_skewed_patterns_match_changelog_replay(spark, as_if_large):
    rng = random.Random(1)
    patterns = ["a.hot.example/x", "a.hot.example", "hot.example/x", "hot.example"]
    changes = [
        (rng.choice(patterns), rng.randrange(200), rng.choice(ACTIONS), None)
        for _ in range(150)
    ]
    rows = [
        (f"http://a.hot.example/x/{n}", rng.choice([77, rng.randrange(-5, 210)]))
        for n in range(400)
    ]

    def replay_changes(as_of: int) -> tuple:
        for pattern in patterns:
            history = [
                (ts, ACTIONS.index(op))
                for key, ts, op, _ in changes
                if key == pattern and ts <= as_of
            ]
            if history and (action := ACTIONS[max(history)[1]]) != "remove":
                return pattern, action == "block"
        return None, False

    result_df = apply_url_list(make_captures(spark, rows), intervals(spark, changes))
    assert_same_rows(
        result_df.select("url", "entry.pattern", "blocked"),
        [(url, *replay_changes(ts)) for url, ts in rows],
    )


def test_handles_empty_url_list_and_empty_captures(spark):
    result_df = apply_url_list(
        make_captures(spark, [("http://bad.example", 11), ("", 11)]),
        intervals(spark, []),
    )
    assert [row.blocked for row in result_df.collect()] == [False, False]
    assert (
        apply_url_list(make_captures(spark, []), intervals(spark, CHANGES)).collect()
        == []
    )
