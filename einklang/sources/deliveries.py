"""Route delivered files from any source to their feeds and parse them into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from einklang.feeds import CORE, CRM, PARTNER, Feed, feeds_of
from einklang.operators.skew import ensure_parallelism
from einklang.sources.delimited import parse_delimited
from einklang.sources.documents import parse_documents
from einklang.sources.pages import stitch_pages

# Delivery table and file name column for each source.
DELIVERY_TABLES = {
    CORE: "source_a_files",
    CRM: "source_b_files",
    PARTNER: "paged_cells",
}
FILE_NAME_COLUMNS = {CORE: "file_name", CRM: "file_name", PARTNER: "source_file"}


def infer_dataset(source: str, file_name: Column) -> Column:
    """Infer the dataset from the file name prefix, returning null if none of the source's feeds match."""
    return coalesce(
        *(
            when(file_name.startswith(feed.file_prefix), feed.dataset)
            for feed in feeds_of(source)
        )
    )


def filter_feed_files(feed: Feed, deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries whose file name starts with the feed's prefix."""
    return deliveries_df.filter(
        col(FILE_NAME_COLUMNS[feed.source]).startswith(feed.file_prefix)
    )


def require_files(feed: Feed, deliveries_df: DataFrame) -> None:
    """Raise if no files were delivered for the feed, since a refresh would then empty its table."""
    if filter_feed_files(feed, deliveries_df).isEmpty():
        raise FileNotFoundError(
            f"{feed.source} delivered no file whose name starts with {feed.file_prefix!r}"
        )


def parse_deliveries(feed: Feed, deliveries_df: DataFrame) -> DataFrame:
    """Parse the feed's files into accepted and rejected rows, as described in :mod:`.headers`."""
    files_df = filter_feed_files(feed, deliveries_df)
    if feed.source == PARTNER:
        return stitch_pages(feed, files_df)
    parser = parse_delimited if feed.source == CORE else parse_documents
    return parser(feed, ensure_parallelism(files_df))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows without the ``outcome`` and ``rejection`` columns."""
    return parsed_df.filter("rejection IS NULL").drop("outcome", "rejection")
