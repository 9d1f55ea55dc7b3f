"""Point-in-time filtering of captures against a URL list.

Domains change ownership, so applying the current list to old captures causes both false positives
and false negatives. A list is therefore represented as a changelog, which is converted to validity
intervals. An as-of join matches each capture to the entries that were valid at its fetch time.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    explode,
    from_json,
    last,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from einklang.operators.skew import (
    bucket_index,
    hot_key_condition,
    join_dimension,
    shuffle_partitions,
)
from einklang.operators.versions import MAX_RANGE_BUCKETS, build_version_history
from einklang.storage.scratch import materialize

# Changelog actions in ascending precedence, which breaks ties between changes with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Captures the host and path of a URL or pattern, ignoring scheme, user, port, query and fragment.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a changelog to entries valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A ``pattern`` is a domain, including its subdomains, optionally followed by leading path segments.
    Matching is case-insensitive. No-op changes do not start a new interval, and current entries have
    a null ``valid_to``. Changes without a host, a date or a known action are ignored, as are any
    extra columns.

    Args:
        changes: Changelog with ``pattern``, a ``dated`` timestamp, an ``action`` from ``ACTIONS``
            and a nullable ``category``.
    """
    parsed = changes.select(
        *_parse_url("pattern"), col("dated").cast("timestamp"), "action", "category"
    )
    valid = parsed.filter("size(labels) > 0 AND dated IS NOT NULL").filter(
        col("action").isin(*ACTIONS)
    )
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    states = valid.groupBy(
        _build_pattern(col("labels"), col("segments")).alias("pattern"), "dated"
    ).agg(F.max(struct(precedence, "action", "category")).alias("state"))
    states = materialize(
        states.select("pattern", "dated", "state.action", "state.category"), "changes"
    )
    entries = build_version_history(states, "pattern", "dated", min_hot_rows=1).filter(
        "action != 'remove'"
    )
    return entries.selectExpr(
        "pattern",
        "dated AS valid_from",
        "superseded_at AS valid_to",
        "action",
        "category",
    )


def apply_url_list(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the best-matching list ``entry``, if any, and a ``blocked`` flag to each capture.

    Among the entries valid at fetch time, the longest domain takes precedence, then the longest path.
    An ``allow`` entry can therefore exempt part of a blocked domain.

    A capture without a host or a fetch time matches nothing and is not blocked. Duplicate rows are
    preserved. Existing ``entry`` and ``blocked`` columns are replaced; all others pass through.

    Args:
        captures: Rows with a ``url`` and a ``fetched_at`` timestamp.
        intervals: The output of :func:`build_validity_intervals`.
    """
    intervals = materialize(intervals, "intervals")
    fetch_key = struct("url", col("fetched_at").cast("timestamp").alias("at")).alias(
        "fetch"
    )
    probes = _generate_probes(
        captures.select(fetch_key).filter("fetch.at IS NOT NULL").distinct(), intervals
    )
    matches = _as_of_join(materialize(probes, "probes"), intervals).groupBy("fetch")
    best_matches = materialize(
        matches.agg(max_by("entry", "reach").alias("entry")), "verdicts"
    )

    keyed_captures = captures.drop("entry", "blocked").select(
        fetch_key, struct("*").alias("row")
    )
    joined = join_dimension(keyed_captures, best_matches, ["fetch"])
    return joined.select(
        "row.*", "entry", col("entry.action").eqNullSafe("block").alias("blocked")
    )


def _parse_url(url_col: str) -> list[Column]:
    """Split a URL column into host ``labels`` and path ``segments``."""
    host, path = (
        regexp_extract(lower(url_col), _URL_PATTERN, group) for group in (1, 2)
    )
    return [
        array_remove(split(host, r"\."), "").alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
    ]


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _generate_probes(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate each candidate ``pattern`` for a fetch, within the length bounds of the listed patterns."""
    sizes = [size("labels"), size("segments")]
    bounds = intervals.select(*_parse_url("pattern")).agg(
        F.min(sizes[0]), *map(F.max, sizes)
    )
    min_labels, max_labels, max_segments = (lit(count or 0) for count in bounds.first())

    parts = fetches.select("fetch", *_parse_url("fetch.url")).filter(
        sizes[0] >= min_labels
    )
    parts = parts.withColumn(
        "n_labels", explode(sequence(min_labels, least(sizes[0], max_labels)))
    )
    parts = parts.withColumn(
        "n_segments", explode(sequence(lit(0), least(sizes[1], max_segments)))
    )
    domain = F.slice("labels", sizes[0] - col("n_labels") + 1, "n_labels")
    pattern = _build_pattern(domain, F.slice("segments", 1, "n_segments"))
    return parts.select(
        pattern.alias("pattern"),
        "fetch",
        struct("n_labels", "n_segments").alias("reach"),
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the ``entry`` for its pattern that was valid at fetch time.

    Probes and entries are sorted into one timeline per pattern, so a probe matches at most one entry
    regardless of how often the pattern changed. To mitigate skew, a hot pattern's timeline is split
    into range buckets for separate tasks, and each entry is replicated to every bucket it overlaps.
    """

    def build_sort_key(time_col: str, tiebreaker: Column) -> Column:
        return struct(
            unix_micros(time_col).alias("at"), tiebreaker.cast("long").alias("tie")
        )

    min_long = lit(-(2**63))
    probes = probes.withColumn("moment", build_sort_key("fetch.at", F.hash("fetch")))
    entries = intervals.select(
        "pattern",
        build_sort_key("valid_from", min_long).alias("moment"),
        struct("*").alias("entry"),
    )
    keys = probes.select("pattern", "moment").union(entries.select("pattern", "moment"))
    is_hot, bounds = hot_key_condition(keys, ["pattern"], min_rows=1), []
    if is_hot is not None:
        sample = keys.filter(is_hot).orderBy(xxhash64("pattern", "moment"))
        bounds = sorted(
            row.moment
            for row in sample.take(min(MAX_RANGE_BUCKETS, 4 * shuffle_partitions(keys)))
        )
    bounds_json = json.dumps([bound.asDict() for bound in bounds])
    sorted_bounds = from_json(lit(bounds_json), "array<struct<at long, tie long>>")

    def get_bucket(sort_key: Column) -> Column:
        if not bounds:
            return lit(0)
        bucket = bucket_index(sorted_bounds, len(bounds), sort_key)
        return (
            when(~is_hot, 0).when(sort_key.at.isNull(), len(bounds)).otherwise(bucket)
        )

    entry_buckets = sequence(
        get_bucket(col("moment")),
        get_bucket(build_sort_key("entry.valid_to", min_long)),
    )
    timeline = probes.withColumn("section", get_bucket(col("moment"))).unionByName(
        entries.withColumn("section", explode(entry_buckets)), allowMissingColumns=True
    )
    window = Window.partitionBy("pattern", "section").orderBy("moment")
    latest_entry = last("entry", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_valid_at_fetch = (
        "fetch.at >= entry.valid_from AND coalesce(fetch.at < entry.valid_to, true)"
    )
    return timeline.withColumn("entry", latest_entry).filter(is_valid_at_fetch)
