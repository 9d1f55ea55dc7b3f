"""Storage for the jobs' tables, exports, models and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from einklang.functions.sql import literal, quote
from einklang.storage.folders import Folder
from einklang.storage.releases import Releases
from einklang.storage.scratch import scratch_path
from einklang.storage.tables import Table


class Warehouse:
    """A root folder plus the catalog schemas that point into it.

    Args:
        spark: The Spark session.
        root: Any path accessible to all executors.
        schema_prefix: Prefix for the schema names ``raw`` and ``staging``, so that several
            warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.schema_prefix = schema_prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, deleted on application exit.

        Its catalog schemas are prefixed with ``tmp_``; a persistent metastore retains their entries.
        """
        return cls(spark, scratch_path(spark, "warehouse"), f"tmp_{uuid4().hex[:8]}_")

    def path(self, name: str) -> str:
        """Resolve a name such as ``clean/customers`` against the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a handle to a table, which may not exist yet. ``key`` applies only to new tables."""
        return Table(self.spark, self.path(name), key)

    def releases(self, name: str) -> Releases:
        """Return a handle to a versioned output of any format whose files are replaced atomically."""
        return Releases(self.spark, self.path(name))

    def schema(self, layer: str) -> str:
        """Return the name of a layer's catalog schema, creating the schema on first use."""
        name = quote(self.schema_prefix + layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {literal(self.path(layer))}"
        )
        return name

    def register(self, layer: str, name: str, location: str, schema: StructType) -> str:
        """Register Parquet files as an external table and return its qualified name.

        For an existing table only the location is updated, preserving its schema and dependent views.
        """
        table_name = f"{self.schema(layer)}.{quote(name)}"
        location_sql = literal(Folder(self.spark, location).absolute())
        if self.spark.catalog.tableExists(table_name):
            self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location_sql}")
        else:
            columns_ddl = schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet LOCATION {location_sql}"
            )
        return table_name

    def expose(self, layer: str, name: str) -> str:
        """Register the current snapshot of the table ``layer/name`` in the catalog."""
        table = self.table(f"{layer}/{name}")
        return self.register(layer, name, table.location(), table.read().schema)

    def publish_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a catalog view for a query and return its qualified name."""
        view_name = f"{self.schema(layer)}.{quote(name)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name
