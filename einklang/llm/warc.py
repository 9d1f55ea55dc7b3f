"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``. Records are grouped into
frames, which compresses better than one frame per record and still lets a reader fetch a record by
decompressing a single frame. The index maps record IDs to bundle, frame and offset within the frame.
Spark commits the index last, so it defines the archive's contents even if tasks fail.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    date_format,
    isnull,
    length,
    lit,
    md5,
    now,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from einklang.llm.seekable import SeekableReader, open_file, write_seekable
from einklang.operators.skew import join_dimension, shuffle_partitions
from einklang.storage.folders import Folder
from einklang.storage.scratch import materialize

# Standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"

_TEXT, _LONG = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _LONG,
        "bundle": _TEXT,
        "frame": _LONG,
        "offset": _LONG,
        "length": _LONG,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "record_type": _TEXT,
        "page_id": _LONG,
        "url": _TEXT,
        "date": _TEXT,
        "payload_digest": _TEXT,
        "refers_to_record": _TEXT,
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing an archive.

    Attributes:
        min_revisit_bytes: Minimum payload size for deduplication. Smaller payloads are always stored.
        frame_bytes: Uncompressed size at which a frame is flushed. Records never span frames.
        frame_records: Maximum number of records per frame.
        bundle_frames: Maximum number of frames per bundle. Each task writes as many bundles as needed.
        level: Zstandard compression level.
    """

    min_revisit_bytes: int = 0
    frame_bytes: int = 2**18
    frame_records: int = 64
    bundle_frames: int = 2_048
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    bundling: ArchiveConfig = ArchiveConfig(),
    fetched_at: Column | None = None,
) -> None:
    """Write a new archive with one record per row, deduplicating payloads.

    The payload is the UTF-8 encoded ``html``, with null treated as empty. Among pages with identical
    payloads, the lowest ``page_id`` (nulls last) gets a response record and the rest get revisit
    records that refer to it. Exact duplicate rows produce identical records. A null ``url`` is written
    as ``about:blank``, and characters not allowed in a URI are percent-encoded. Extra columns are
    ignored. Empty input produces an archive without bundles.

    Args:
        pages: Rows with an integer ``page_id``, ``url`` and ``html``.
        folder: Output path. Must be accessible to executors through an Arrow filesystem.
        bundling: Archive write options.
        fetched_at: Capture timestamp. Defaults to the write time when null or omitted.
    """
    spark = pages.sparkSession
    bundle_folder = Folder(spark, f"{folder}/bundles")
    if bundle_folder.names():
        raise FileExistsError(f"{folder} already holds an archive")
    bundle_folder.create()

    payload = coalesce("html", lit("")).cast("binary")
    fetch_time = (lit(None) if fetched_at is None else fetched_at).cast("timestamp")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        fetch_time.alias("fetched"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    captures = captures.withColumn(
        "record_id", _record_id("page_id", "url", "fetched", "content")
    )

    hashes = captures.where(length("payload") >= bundling.min_revisit_bytes)
    hashes = materialize(hashes.select("content", "page_id", "record_id"), "contents")
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id")).record_id
    hash_counts = hashes.groupBy("content").agg(
        original_id.alias("original"), count("*").alias("rows")
    )
    originals = materialize(hash_counts.where("rows > 1").drop("rows"), "originals")

    utc_time = convert_timezone(
        None, lit("UTC"), coalesce("fetched", now()).cast("timestamp_ntz")
    )
    records = join_dimension(captures, originals, ["content"], keys_like=hashes).select(
        "record_id",
        "page_id",
        "url",
        date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        nullif("original", "record_id").alias("refers_to"),
        "payload",
    )
    write = partial(_write_bundles, folder=bundle_folder.absolute(), bundling=bundling)
    index = records.sortWithinPartitions("page_id", "record_id").mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows, decompressing only the required frames, once each.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, the base32 SHA-1
    ``payload_digest``, and either ``payload`` (responses) or ``refers_to_record`` (revisits).
    Reading fails if a record ID does not match the index or a payload does not match its digest.
    """
    read = partial(
        _read_frames, folder=Folder(index.sparkSession, f"{folder}/bundles").absolute()
    )
    # Set the partition count explicitly: index rows are tiny, but the frames they point to are large.
    locations = index.select("record_id", "bundle", "frame", "offset", "length")
    by_frame = locations.repartition(shuffle_partitions(index), "bundle", "frame")
    return by_frame.sortWithinPartitions("bundle", "frame").mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic, name-based UUID from the columns that identify a capture."""
    key_hash = md5(to_json(struct(*key_cols), {"timeZone": "UTC"}))
    return regexp_replace(
        key_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, bundling: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    step = bundling.frame_records
    chunks = (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    )
    captures = (row for chunk in chunks for row in chunk.to_pylist())
    for first_capture in captures:
        index_rows: list[dict] = []
        frames = _build_frames(chain([first_capture], captures), bundling, index_rows)
        bundle_name = write_seekable(folder, frames, ".warc.zst", bundling.level)
        yield pa.RecordBatch.from_pylist(
            [row | {"bundle": bundle_name} for row in index_rows], _INDEX_SCHEMA
        )


def _build_frames(
    captures: Iterable[dict], bundling: ArchiveConfig, index_rows: list[dict]
) -> Iterator[bytes]:
    """Yield the frames of one bundle, appending each record's location to ``index_rows``."""
    frame_no, records, offset = 0, [], 0
    for capture in captures:
        records.append(_serialize_record(capture))
        ids = {"record_id": capture["record_id"], "page_id": capture["page_id"]}
        index_rows.append(
            ids | {"frame": frame_no, "offset": offset, "length": len(records[-1])}
        )
        offset += len(records[-1])
        if offset >= bundling.frame_bytes or len(records) >= bundling.frame_records:
            yield b"".join(records)
            frame_no, records, offset = frame_no + 1, [], 0
            if frame_no >= bundling.bundle_frames:
                return
    if records:
        yield b"".join(records)


def _serialize_record(capture: dict) -> bytes:
    payload = capture["payload"]
    original_id = capture["refers_to"]
    block = _HTTP_HEADER % len(payload) + (b"" if original_id else payload)
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"] or _NO_URL, safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    index_rows = (row for batch in batches for row in batch.to_pylist())
    for bundle, bundle_rows in groupby(index_rows, itemgetter("bundle")):
        with open_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_no, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                frame = reader.frame(frame_no)
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(frame, row) for row in frame_rows], _RECORD_SCHEMA
                )


def _parse_record(frame: bytes, index_row: dict) -> dict:
    header, _, body = frame[
        index_row["offset"] : index_row["offset"] + index_row["length"]
    ].partition(_BLANK_LINE)
    fields = dict(
        line.partition(": ")[::2]
        for line in header.decode(errors="replace").split("\r\n")
    )
    if fields.get("WARC-Record-ID") != index_row["record_id"]:
        raise ValueError(
            f"{index_row['bundle']} does not hold {index_row['record_id']} where the index says"
        )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _digest(payload) != digest:
            raise ValueError(
                f"the payload of {index_row['record_id']} does not have its digest"
            )
    return {
        "record_id": index_row["record_id"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
