"""Resolve and read input tables by logical name.

A job's ``data`` argument, passed here as ``input_spec``, specifies their location:

* ``<folder>``: Parquet files or directories named ``<table>.parquet``;
* ``catalog:<schema>``: tables in a catalog schema, such as a warehouse's raw layer or a database
  attached through a JDBC catalog. Partner tables may use their PDF header titles as column names;
* ``drop:<folder>``: the raw delivered files, in one subdirectory per source;
* several of these, separated by ``|``: each table is read from the first location that contains it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from einklang.feeds import FEED_BY_TABLE, FEEDS, Feed, RawTables
from einklang.functions.sql import quote
from einklang.sources.deliveries import DELIVERY_TABLES
from einklang.sources.drops import read_drop_folder
from einklang.storage.folders import Folder

CATALOG_PREFIX = "catalog:"
DROP_PREFIX = "drop:"
OR = "|"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT, _INT = StringType(), IntegerType()
_FILES_SCHEMA = _build_schema(
    file_name=_TEXT, received_at=TimestampNTZType(), content=_TEXT
)
SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    "source_a_files": _FILES_SCHEMA,
    "source_b_files": _FILES_SCHEMA,
    "paged_cells": _build_schema(
        source_file=_TEXT, page_no=_INT, row_no=_INT, cells=ArrayType(_TEXT)
    ),
    "customer_labels": _build_schema(customer_id=_TEXT, source=_TEXT, master_id=_TEXT),
    "contract_codes": _build_schema(
        code=_TEXT, source=_TEXT, field_name=_TEXT, meaning=_TEXT
    ),
}

# Limit the micro-batch size so that a large backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30


def parquet_path(base_path: str, name: str) -> str:
    """Return the path of a Parquet table under ``base_path``."""
    return f"{base_path}/{name}.parquet"


def catalog_name(location: str, name: str) -> str | None:
    """Return the qualified table name, or None if the location is not a catalog schema."""
    return (
        f"{location.removeprefix(CATALOG_PREFIX)}.{quote(name)}"
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def get_first_location(input_spec: str) -> str:
    """Return the first input location, for jobs that read something other than the named tables."""
    return input_spec.partition(OR)[0]


def locate_table(spark: SparkSession, input_spec: str, name: str) -> str:
    """Return the first input location that contains the table, falling back to the last location."""
    *candidates, fallback = input_spec.split(OR)
    return next(
        (location for location in candidates if has_table(spark, location, name)),
        fallback,
    )


def has_table(spark: SparkSession, input_spec: str, name: str) -> bool:
    """Return whether any input location contains the table."""
    location = locate_table(spark, input_spec, name)
    if location.startswith(DROP_PREFIX):
        return name in DELIVERY_TABLES.values()
    if qualified_name := catalog_name(location, name):
        return spark.catalog.tableExists(qualified_name)
    return Folder(spark, parquet_path(location, name)).exists()


def read_table(
    spark: SparkSession, input_spec: str, name: str, *, declared: bool = True
) -> DataFrame:
    """Read an input table. Parquet uses the declared schema, or infers one if ``declared`` is false."""
    input_spec = locate_table(spark, input_spec, name)
    if input_spec.startswith(DROP_PREFIX):
        return read_drop_folder(
            spark.read, input_spec.removeprefix(DROP_PREFIX), _get_delivery_source(name)
        )
    if qualified_name := catalog_name(input_spec, name):
        df = spark.table(qualified_name)
        feed = FEED_BY_TABLE.get(name)
        return df.toDF(*feed.raw_names(df.columns)) if feed else df
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    return reader.parquet(parquet_path(input_spec, name))


def read_raw(spark: SparkSession, input_spec: str, feeds: Iterable[Feed]) -> RawTables:
    """Read the raw table for each of the given feeds."""
    return {feed: read_table(spark, input_spec, feed.table) for feed in feeds}


def read_deliveries(spark: SparkSession, input_spec: str, source: str) -> DataFrame:
    """Read a source's delivery table."""
    return read_table(spark, input_spec, DELIVERY_TABLES[source])


def read_stream(spark: SparkSession, input_spec: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    input_spec = locate_table(spark, input_spec, name)
    if input_spec.startswith(DROP_PREFIX):
        return read_drop_folder(
            reader, input_spec.removeprefix(DROP_PREFIX), _get_delivery_source(name)
        )
    if qualified_name := catalog_name(input_spec, name):
        return reader.table(qualified_name)
    # Use a glob pattern, because a plain path would have to be a directory.
    return reader.schema(SCHEMAS[name]).parquet(parquet_path(input_spec, f"{{{name}}}"))


def _get_delivery_source(name: str) -> str:
    for source, table in DELIVERY_TABLES.items():
        if table == name:
            return source
    raise ValueError(f"a drop folder holds deliveries only; ingest them to get {name}")
