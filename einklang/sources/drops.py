"""Read the drop folders where source systems deliver their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from einklang.feeds import PARTNER
from einklang.operators.frames import constant_table
from einklang.sources.pdf import extract_tables
from einklang.storage.folders import Folder

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_drop_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, source: str
) -> DataFrame:
    """Read the files in ``folder/source`` into the schema of that source's delivery table."""
    files_df = read_files(reader, folder, source)
    if source == PARTNER:
        return extract_tables(files_df)
    return files_df.withColumn("content", col("content").cast("string"))


def read_files(
    reader: DataFrameReader | DataStreamReader, folder: str, source: str
) -> DataFrame:
    """Read the files in ``folder/source`` as ``file_name``, ``received_at`` and binary ``content``.

    Each file becomes one value, which Spark limits to 2 GB; see :mod:`.bulk` for larger files. Files
    whose name starts with ``_`` or ``.`` are ignored. Streaming reads also skip zero-byte files.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(f"{folder}/{source}")
    )
    if not files_df.isStreaming:
        # Spark creates no scan task for an empty file, so add these from a directory listing.
        empty_files = Folder(files_df.sparkSession, f"{folder}/{source}").empty_files()
        if visible_files := [
            entry for entry in empty_files if not entry[0].startswith(("_", "."))
        ]:
            empty_files_df = constant_table(
                files_df.sparkSession, visible_files, "path STRING, modified BIGINT"
            )
            files_df = files_df.union(
                empty_files_df.selectExpr(
                    "path", "timestamp_millis(modified)", "0L", "X''"
                )
            )
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS received_at",
        "content",
    )
