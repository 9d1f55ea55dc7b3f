"""Definitions of the three source systems and their six feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

CORE = "source_a"
CRM = "source_b"
PARTNER = "source_c"
SOURCES = (CORE, CRM, PARTNER)


@dataclass(frozen=True)
class Feed:
    """A dataset delivered by a source system.

    Attributes:
        source: Name of the source system.
        dataset: ``customers`` or ``contracts``.
        file_prefix: Prefix of the feed's file names.
        columns: Raw column names. The first is the record id; for contracts, the second is the customer id.
        numeric: Columns delivered as numbers. All others are strings.
        printed_titles: Column headers, if the feed is delivered as printed tables.
        unique_ids: Whether ids are unique within a full export. If false, duplicate rows may occur.
    """

    source: str
    dataset: str
    file_prefix: str
    columns: tuple[str, ...]
    numeric: tuple[str, ...] = ()
    printed_titles: tuple[str, ...] = ()
    unique_ids: bool = False

    @property
    def table(self) -> str:
        """Logical name of the raw table."""
        return f"raw_{self.source}_{self.dataset}"

    @property
    def view(self) -> str:
        """Name of the staging view."""
        return f"stg_{self.source}_{self.dataset}"

    @property
    def id_column(self) -> str:
        """The raw column that identifies a record within its source."""
        return self.columns[0]

    @property
    def customer_column(self) -> str:
        """The raw column that holds a customer id."""
        return self.columns[0 if self.dataset == "customers" else 1]

    @property
    def titles(self) -> tuple[str, ...]:
        """Column names as they appear in the file header."""
        return self.printed_titles or self.columns

    @property
    def schema(self) -> StructType:
        """Schema of the raw table. Printed feeds accumulate daily, so they include ``source_file``."""
        names = self.columns + (("source_file",) if self.printed_titles else ())
        return StructType(
            [
                StructField(n, DoubleType() if n in self.numeric else StringType())
                for n in names
            ]
        )

    def raw_names(self, columns: Iterable[str]) -> list[str]:
        """Map printed headers to raw column names, leaving other names unchanged."""
        column_by_title = dict(zip(self.titles, self.columns, strict=True))
        return [column_by_title.get(name, name) for name in columns]


# File prefixes, column names and printed headers, exactly as the source systems write them.
CORE_CUSTOMERS = Feed(
    CORE,
    "customers",
    "kunden_export",
    ("kundennr", "nachname", "vorname", "geburtsdatum", "plz", "ort", "strasse"),
)
CORE_CONTRACTS = Feed(
    CORE,
    "contracts",
    "vertraege_export",
    ("vertragsnr", "kundennr", "beginn", "typ", "betrag", "status"),
)
CRM_CUSTOMERS = Feed(
    CRM,
    "customers",
    "customers",
    ("customer_id", "full_name", "date_of_birth", "postal_code", "city", "email"),
    unique_ids=True,
)
CRM_CONTRACTS = Feed(
    CRM,
    "contracts",
    "contracts",
    ("contract_id", "customer_id", "start_date", "category", "amount", "status"),
    numeric=("amount",),
    unique_ids=True,
)
PARTNER_CUSTOMERS = Feed(
    PARTNER,
    "customers",
    "partner_export_day",
    ("cust_no", "name", "geb_dat", "adresse"),
    printed_titles=("Cust.No.", "Name", "Geb.-Dat.", "Adresse"),
)
PARTNER_CONTRACTS = Feed(
    PARTNER,
    "contracts",
    "partner_contracts_day",
    ("vertr_nr", "cust_no", "beginn", "typ", "betrag", "status"),
    printed_titles=("Vertr.-Nr.", "Cust.No.", "Beginn", "Typ", "Betrag", "Status"),
)

CUSTOMER_FEEDS = (CORE_CUSTOMERS, CRM_CUSTOMERS, PARTNER_CUSTOMERS)
CONTRACT_FEEDS = (CORE_CONTRACTS, CRM_CONTRACTS, PARTNER_CONTRACTS)
FEEDS = CUSTOMER_FEEDS + CONTRACT_FEEDS
FEED_BY_TABLE = {feed.table: feed for feed in FEEDS}

RawTables = Mapping[Feed, DataFrame]


def feeds_of(*sources: str) -> tuple[Feed, ...]:
    """Return the customer and contract feeds for the given sources."""
    for source in sources:
        if source not in SOURCES:
            raise ValueError(
                f"unknown source {source!r}; choose from {', '.join(SOURCES)}"
            )
    return tuple(
        feed
        for source in dict.fromkeys(sources)
        for feed in FEEDS
        if feed.source == source
    )
