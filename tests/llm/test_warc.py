"""Round-trip WARC archives through the library and a standard Zstandard decoder. All pages are synthetic."""

from __future__ import annotations

import io
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from einklang.llm.queries import archived_pages
from einklang.llm.queries_sql import ARCHIVED_PAGES
from einklang.llm.warc import ArchiveConfig, read_index, read_records, write_archive
from einklang.operators.frames import constant_table
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, run_sql

PLAIN_PAGES = [(n, f"http://example.org/{n}", f"<p>{prose(n)}</p>") for n in range(25)]
SMALL_FRAMES = ArchiveConfig(frame_records=4, bundle_frames=3)


def write(spark, rows, folder, bundling=SMALL_FRAMES):
    pages_df = with_clashing_columns(
        constant_table(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )
    write_archive(
        pages_df.coalesce(1),
        str(folder),
        bundling,
        lit(datetime(2025, 3, 1, 12, tzinfo=UTC)),
    )
    return read_index(spark, str(folder))


def test_bundles_are_standard_warc_files_with_seek_table(spark, tmp_path):
    write(spark, PLAIN_PAGES, tmp_path)
    payloads, frame_counts = [], []
    for bundle in (tmp_path / "bundles").iterdir():
        data = bundle.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = list(struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9]))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .readall()
        )
        assert magic == 0x8F92EAB1 and bundle.name.endswith(".warc.zst")
        assert [*map(sum, zip(*frame_sizes, strict=True))] == [
            len(data) - 17 - 8 * num_frames,
            len(decompressed),
        ]
        frame_counts.append(num_frames)
        stream = io.BytesIO(decompressed)
        while version := stream.readline():
            headers = b"".join(iter(stream.readline, b"\r\n"))
            assert (
                version == b"WARC/1.1\r\n"
                and b"WARC-Date: 2025-03-01T12:00:00Z\r\n" in headers
            )
            block = stream.read(int(re.search(rb"Content-Length: (\d+)", headers)[1]))
            payloads.append(block.partition(b"\r\n\r\n")[2].decode())
            assert stream.read(4) == b"\r\n\r\n"
    assert sorted(frame_counts) == [1, 3, 3] and sorted(payloads) == sorted(
        row[2] for row in PLAIN_PAGES
    )


def test_reads_only_requested_frame_and_detects_corruption(spark, tmp_path):
    index_df = write(spark, PLAIN_PAGES, tmp_path)
    bundle = tmp_path / "bundles" / index_df.filter("page_id = 0").first().bundle
    # The first frame is corrupted on purpose.
    bundle.write_bytes(bundle.read_bytes()[:60] + b"damage" + bundle.read_bytes()[66:])
    (record,) = read_records(index_df.filter("page_id = 6"), str(tmp_path)).collect()
    assert (record.page_id, record.url, bytes(record.payload).decode()) == PLAIN_PAGES[
        6
    ]
    with pytest.raises(PythonException):
        read_records(index_df.filter("page_id = 0"), str(tmp_path)).collect()


def test_write_is_deterministic_and_refuses_to_overwrite(spark, tmp_path):
    first_df, second_df = (
        write(spark, rows, tmp_path / f"{n} ä%20")
        for n, rows in enumerate([PLAIN_PAGES] * 2)
    )
    assert_same_rows(first_df, second_df)
    with pytest.raises(FileExistsError):
        write(spark, PLAIN_PAGES, tmp_path / "0 ä%20")


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    rows = [
        (n, "http://example.org/ä b\r\nWARC-Type: revisit", text)
        for n, text in enumerate(texts)
    ]
    index_df = write(
        spark,
        [*rows, (None, None, "no id"), (-1, "", "twice"), (-1, "", "twice")],
        tmp_path,
    )
    url = "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    expected = [(n, url, text) for n, _, text in rows] + [
        (None, "about:blank", "no id")
    ]
    records_df = read_records(index_df, str(tmp_path)).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert_same_rows(records_df, expected + [(-1, "about:blank", "twice")] * 2)


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {9: 3, None: 3, 7: 5}), (4, {9: 3, None: 3}), (5, {})]
)
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, as_if_large, least, revisits
):
    rows = [
        (9, "a", "same"),
        (3, "b", "same"),
        (None, "c", "same"),
        (5, "d", None),
        (7, "e", ""),
    ]
    index_df = write(spark, rows, tmp_path, ArchiveConfig(min_revisit_bytes=least))
    records = {
        row.record_id: row for row in read_records(index_df, str(tmp_path)).collect()
    }
    revisit_records = [row for row in records.values() if row.record_type == "revisit"]
    assert {
        row.page_id: records[row.refers_to_record].page_id for row in revisit_records
    } == revisits
    assert len(records) == 5 and all(row.payload is None for row in revisit_records)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert read_records(write(spark, [], tmp_path), str(tmp_path)).collect() == []


def test_archived_pages_match_reference_query(spark, medium, tmp_path):
    pages_df = spark.read.parquet(f"{medium}/pages.parquet")
    duplicates_df = pages_df.filter("page_id % 3 = 0").withColumn(
        "page_id", expr("100 - page_id * 1000")
    )
    pages_df.union(duplicates_df.filter("page_id != 100")).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)), run_sql(ARCHIVED_PAGES, tmp_path)
    )
