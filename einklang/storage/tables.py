"""Parquet tables with full refresh, append, upsert and a quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from einklang.functions.sql import quote
from einklang.operators.frames import union_by_name
from einklang.operators.skew import join_dimension
from einklang.operators.versions import get_latest_records
from einklang.storage.folders import Folder
from einklang.storage.releases import Release, Releases
from einklang.storage.scratch import COMPRESSION

REJECTION = "rejection"
MAX_PENDING_UPSERTS = 8
# Batches with up to this many keys use an IN filter; larger ones use a range filter.
MAX_LISTED_KEYS = 1_000
# Row limit per Parquet page, the smallest unit of a keyed table that a scan can skip or read.
PAGE_ROWS = 1_000

_ACCEPTED = "quarantined=false"
_QUARANTINED = "quarantined=true"


class Table:
    """A Parquet table with atomic writes.

    The first write fixes the schema and the key; later writes resolve columns by name. Input rows
    may include a ``rejection`` struct column. Rows where it is not null are quarantined in the same
    pass, so a load and its rejected rows are always committed together.

    Small changes are cheap regardless of table size. Files are sorted by key, so Parquet statistics
    let a scan skip to the pages holding a batch's keys. Upserts are merge-on-read: only changed rows
    are written, and reads filter out the superseded ones. Accumulated upserts are compacted together,
    and are compacted with older data only once they reach a comparable size.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.releases = Releases(spark, path)
        self._first_key = key

    @property
    def key(self) -> list[str]:
        """The key columns used to match rows in an upsert."""
        return list(self.releases.current().key if self.exists() else self._first_key)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.releases.exists()

    def read(
        self, where: Column | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result.

        ``where`` is a predicate on the key, such as the one returned by :meth:`near`.
        """
        release = (
            self.releases.current()
            if version is None
            else self.releases.numbered(version)
        )
        return self._rows(release, _ACCEPTED, where=where).drop(REJECTION)

    def near(self, rows: DataFrame) -> Column:
        """Build a data-skipping predicate that matches all keys in ``rows`` and prunes most others."""
        key_col = self.key[0]
        keys = [
            key for (key,) in rows.select(key_col).distinct().take(MAX_LISTED_KEYS + 1)
        ]
        if len(keys) <= MAX_LISTED_KEYS:
            return col(key_col).isin(keys)
        return col(key_col).between(*rows.agg(F.min(key_col), F.max(key_col)).first())

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        return join_dimension(
            self.read(self.near(rows)),
            rows.select(*self.key).distinct(),
            self.key,
            "left_semi",
        )

    def quarantine(self) -> DataFrame:
        """Return the ``rejection`` fields of the quarantined rows."""
        return self._rows(self.releases.current(), _QUARANTINED).select(
            f"{REJECTION}.*"
        )

    def location(self) -> str:
        """Compact the table and return its plain Parquet folder for use by external tools."""
        self.compact()
        return f"{self.releases.current_folder()}/{_ACCEPTED}"

    def prepare(self, rows: DataFrame) -> Release:
        """Write rows as an uncommitted release; call ``releases.publish`` to commit it."""
        if self.exists():
            rows = _conform_to_schema(
                rows, StructType.fromDDL(self.releases.current().schema)
            )
        release = Release(
            [self.releases.new_folder()], rows.schema.toNullable().toDDL(), self.key
        )
        folder, partition_cols = release.folders[0], []
        if REJECTION in rows.columns:
            rows = rows.withColumn("quarantined", col(REJECTION).isNotNull())
            partition_cols = ["quarantined"]
        writer = rows.write
        if release.key:
            writer = rows.sortWithinPartitions(*partition_cols, *release.key).write
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer = writer.option("compression", COMPRESSION)
        writer.partitionBy(*partition_cols).parquet(
            folder if partition_cols else f"{folder}/{_ACCEPTED}"
        )
        for partition in (_ACCEPTED, _QUARANTINED):
            Folder(self.spark, f"{folder}/{partition}").create()
        return release

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the new rows as stored."""
        release = self.prepare(rows)
        self.releases.publish(release)
        return self._rows(release, _ACCEPTED).drop(REJECTION)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows to a table without a key and return them as stored."""
        if self.key:
            raise ValueError(f"{self.releases.path} has a key; upsert into it")
        return self._add(rows)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert rows, replacing all existing rows with a matching key, and return them as stored."""
        if not self.key:
            raise ValueError(f"{self.releases.path} needs a key for upserts")
        upserted_df = self._add(rows)
        folders = self.releases.current().folders
        if len(folders) > MAX_PENDING_UPSERTS:
            sizes = [Folder(self.spark, folder).size() for folder in folders]
            compactable_indices = (
                i
                for i, size in enumerate(sizes[:-1])
                if size <= 2 * sum(sizes[i + 1 :])
            )
            self.compact(spare=next(compactable_indices, len(folders) - 2))
        return upserted_df

    def merge(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Merge rows into the table, keeping the latest per key by ``order``; incoming rows win ties.

        Merging is therefore idempotent and independent of call order.
        """
        candidates_df = rows.withColumn("_given", lit(True))
        if self.exists():
            candidates_df = candidates_df.unionByName(
                self.matching(rows).withColumn("_given", lit(False))
            )
        self.upsert(
            get_latest_records(candidates_df, self.key, [*order, "_given"])
            .filter("_given")
            .drop("_given")
        )

    def compact(self, spare: int = 0) -> None:
        """Compact all but the ``spare`` oldest writes into one folder. A single folder needs no join to read."""
        release = self.releases.current()
        old_folders = release.folders[:spare]
        recent_release = release._replace(folders=release.folders[spare:])
        if len(recent_release.folders) > 1:
            compacted = self.prepare(
                self._rows(recent_release, _ACCEPTED, _QUARANTINED)
            )
            self.releases.publish(
                compacted._replace(folders=[*old_folders, *compacted.folders])
            )

    def _add(self, rows: DataFrame) -> DataFrame:
        existing_folders = self.releases.current().folders if self.exists() else []
        new_release = self.prepare(rows)
        self.releases.publish(
            new_release._replace(folders=[*existing_folders, *new_release.folders])
        )
        return self._rows(new_release, _ACCEPTED).drop(REJECTION)

    def _rows(
        self, release: Release, *partitions: str, where: Column | None = None
    ) -> DataFrame:
        def scan(folders: Sequence[str], *partition_dirs: str) -> DataFrame:
            paths = [
                f"{folder}/{partition}"
                for folder in folders
                for partition in partition_dirs
            ]
            df = self.spark.read.schema(release.schema).parquet(*paths)
            return df if where is None else df.filter(where)

        def scan_with_write_index(indices: range, *partition_dirs: str) -> DataFrame:
            return union_by_name(
                scan([release.folders[i]], *partition_dirs).withColumn("_write", lit(i))
                for i in indices
            )

        last_index = len(release.folders) - 1
        if not (last_index and release.key):
            return scan(release.folders, *partitions)
        upserted_df = scan_with_write_index(
            range(1, last_index + 1), _ACCEPTED, _QUARANTINED
        )
        last_writes_df = upserted_df.groupBy(*release.key).agg(
            F.max("_write").alias("_last_write")
        )
        earlier_df = join_dimension(
            scan_with_write_index(range(last_index), *partitions),
            last_writes_df,
            release.key,
        )
        latest_df = scan(release.folders[last_index:], *partitions)
        retained_df = earlier_df.filter("_write >= coalesce(_last_write, 0)")
        return latest_df.union(retained_df.select(*map(quote, latest_df.columns)))


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to the schema. Missing columns become null; extra ones raise an error."""
    extra_cols = [name for name in rows.columns if name not in schema.names]
    if extra_cols:
        raise ValueError(f"the table has no column {', '.join(extra_cols)}")
    return rows.to(schema)
