"""Small input tables made up mostly of edge cases and malformed values.

All people, addresses and corrupted text here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta

from einklang import feeds
from einklang.feeds import Feed
from einklang.sources.inputs import SCHEMAS

MISSING_MARKERS = [None, "", "n/a", "NA", "NULL", "#N/A N/A", "-1.#QNAN", " NA", " "]
SURNAMES = (
    "Meyer|Mayer|MEIER|Myeer|Grülk|GrÃ¼lk|GrÃ\u0083Â¼lk|Gru\u0308lk| Grülk |GrÃ¼lk Ł|Wałęsa|Ã|"
    "von der Heide|ter Horst zu|van|Li|O'Hara|Gold😀mann|Gol😀dmann|Ｚeta|#Raute"
).split("|")
FIRST_NAMES = "Anna|ANNA|Anne|Hans Peter|Jörg|JÃ¶rg|A.|Maria de".split("|")
GERMAN_DATES = (
    "05.03.1980|5.3.1980|05.03.1980|06.03.1980|01.01.1900|29.02.2020|29.02.2021|31.12.2026|"
    "01.01.2015|10.10.1582|01.01.0001|01.01.0000|31.12.9999|1980-03-05|05.03.80|05.03.1980\n|"
    " 05.03.1980|005.03.1980|٠٥.٠٣.١٩٨٠"
).split("|")
ISO_DATES = (
    "1980-03-05|1980-03-05|1980-03-06|1900-01-01|2020-02-29|2021-02-29|2026-12-31|0001-01-01|"
    "0000-01-01|1980-3-5|1980-03-05T00:00:00|1980-03-05 |05.03.1980|+1980-03-05"
).split("|")
POSTAL_CODES = "01234|01234|54321|99999|1234|D-01234| 01234|01234\n".split("|")
CITIES = "Halle (Saale)|HALLE (SAALE)|Brück|BrÃ¼ck|Ort, 54321 Zweit|Zwei\nZeilen".split(
    "|"
)
STREETS = (
    "Bergstr. 3|Bergstrasse 3|bergstraße 7a|Lange Str. 1|Strasser Weg 1|Strassestrasse. 2|17|"
    'Hof; hinten|Haus "Alt" 2|Weg \\ 5|Gasse 1\r\nOG|Strasseö 1|Pfad 9 '
    + "lange Bemerkung " * 40
).split("|")
EMAILS = "a@b.example|A@B.example|kein-at|a@b|a b@c.example|a@@b.example|a@b.example\n".split(
    "|"
)
AMOUNTS = (
    "1.234,56|1.234,56 EUR|1234,56|1.234|1.234,5|150,00|149,99|5.000,00|5.000,01EUR|0|-0,00|-0,50|"
    "-1.234,50   EUR|1,234.56|12.34|1.2345|1.234,567|1.234,56 €|ca. 200|,50|007|"
    "9.999.999.999.999.999,99|10.000.000.000.000.000|" + "9" * 45
).split("|")
NUMBERS = [
    None,
    1234.56,
    150.0,
    1.005,
    2.675,
    -0.005,
    -0.001,
    1e-9,
    1e15 + 0.5,
    1e16,
    1e300,
]
CATEGORIES = "Typ A|typ a|TYPB|type_c|Type_ B|Typ D|typ  a|typ a |type_a|TYPA".split(
    "|"
)
STATUSES = "aktiv|gekuendigt|active|cancelled|1|0|aktiv|active|1|Aktiv|1.0".split("|")
CODES = [
    ("Typ A", "source_a", "category", "Typ A"),
    ("aktiv", "source_a", "status", "active"),
    ("TYPA", "source_b", "category", "Typ A"),
    ("1", "source_c", "status", "active"),
    ("1", "source_c", "category", "Typ B"),
]

_MIDNIGHT = datetime(2026, 3, 20)


def build_tables() -> dict[str, list[tuple]]:
    """Build the test tables, keyed by name. The output is deterministic."""
    rng = random.Random(7)
    tables = {feed.table: _make_raw_rows(rng, feed) for feed in feeds.FEEDS}
    # Add a block too large for pairwise comparison, and a chain where only adjacent records are similar.
    tables[feeds.CORE_CUSTOMERS.table] += [
        (f"A-{500 + i}", "Unbekannt", "Kunde", "02.02.1970", None, "Brück", None)
        for i in range(21)
    ] + [
        (
            f"A-{700 + 7 * i % 30}",
            "Kette",
            f"V{i // 2}",
            f"1.1.{1950 + (i + 1) // 2}",
            "11111",
            "X",
            "Y",
        )
        for i in range(30)
    ]
    labels = [
        (f"{source[-1].upper()}-{i}", source, f"MC-{rng.randrange(30)}")
        for source in feeds.SOURCES
        for i in range(0, 90, 2)
    ]
    return tables | {
        "source_a_files": _with_received_at(rng, _make_csv_files(rng)),
        "source_b_files": _with_received_at(rng, _make_json_files(rng)),
        "paged_cells": _make_paged_cells(rng),
        "customer_labels": labels,
        "contract_codes": CODES,
    }


def build_empty_tables() -> dict[str, list[tuple]]:
    """Build tables with no rows, except for one empty delivered file per feed."""
    file_names = {
        s: [f"{feed.file_prefix}.pdf" for feed in feeds.feeds_of(s)]
        for s in feeds.SOURCES
    }
    return {name: [] for name in SCHEMAS} | {
        "source_a_files": [(name, _MIDNIGHT, "") for name in file_names[feeds.CORE]],
        "source_b_files": [(name, _MIDNIGHT, "") for name in file_names[feeds.CRM]],
        "paged_cells": [(name, 1, 0, None) for name in file_names[feeds.PARTNER]],
    }


def _make_record(rng: random.Random, feed: Feed, id_number: int) -> list:
    def sample(values):
        return rng.choice(MISSING_MARKERS if rng.random() < 0.1 else values)

    def sample_skewed(values):
        return sample(values[:3] if rng.random() < 0.5 else values)

    id_prefix = feed.source[-1].upper()
    if feed.dataset == "contracts":
        customer_id = sample(
            [f"{id_prefix}-0", f"{id_prefix}-{rng.randrange(99)}", "A-1", "Cust.No."]
        )
        is_crm = feed.source == feeds.CRM
        amount = rng.choice(NUMBERS) if is_crm else sample_skewed(AMOUNTS)
        start_date = sample_skewed(ISO_DATES if is_crm else GERMAN_DATES)
        return [
            f"{id_prefix}V-{id_number}",
            customer_id,
            start_date,
            sample_skewed(CATEGORIES),
            amount,
            sample(STATUSES),
        ]

    last = sample_skewed(SURNAMES)
    first = sample_skewed(FIRST_NAMES)
    birth_date = sample_skewed(GERMAN_DATES)
    postal_code = sample_skewed(POSTAL_CODES)
    city = sample_skewed(CITIES)
    street = sample_skewed(STREETS)
    if feed.source == feeds.CORE:
        return [f"A-{id_number}", last, first, birth_date, postal_code, city, street]
    if feed.source == feeds.CRM:
        name = sample(
            [f"{last}, {first}"] * 6
            + [last, f"{last},{first}", f"{last}, {first}, Dr.", ", "]
        )
        return [
            f"B-{id_number}",
            name,
            sample_skewed(ISO_DATES),
            postal_code,
            city,
            sample(EMAILS),
        ]
    name = sample(
        [f"{first} {last}"] * 6 + [last, f"{first}  {last}", f"{first} {last}\n"]
    )
    address = sample(
        [f"{street}, {postal_code} {city}"] * 6
        + [street, f"{street}, {postal_code} ", f", {postal_code}"]
    )
    return [f"C-{id_number}", name, birth_date, address]


def _make_delivered_records(rng: random.Random, feed: Feed, count: int) -> list[list]:
    """Generate records with duplicate and occasionally missing IDs."""
    records = [_make_record(rng, feed, rng.randrange(60, 100)) for _ in range(count)]
    for record in records[::7]:
        record[0] = rng.choice(MISSING_MARKERS)
    return records


def _make_raw_rows(rng: random.Random, feed: Feed) -> list[tuple]:
    rows = [_make_record(rng, feed, id_number) for id_number in range(80)]
    if feed.numeric:
        rows += [
            [f"BV-{n}", "B-0", None, None, float(n), None]
            for n in ("nan", "inf", "-inf")
        ]
    if feed.printed_titles:
        rows += (
            _make_delivered_records(rng, feed, 120)
            + rows[:20] * 2
            + [list(feed.titles)] * 3
        )
        day_suffixes = [
            "01_1",
            "01_2",
            "02_1",
            "09_1",
            "10_1",
            "18_1",
            "123",
            "x",
            "1_day05",
        ]
        rows = [
            [*row, f"{feed.file_prefix}{rng.choice(day_suffixes)}.pdf"] for row in rows
        ]
    else:
        rows += [
            [edge_case_id, *rows[0][1:]]
            for edge_case_id in ("", "NA", "Cust.No.", "Vertr.-Nr.", "A-1 ")
        ]
    if not feed.unique_ids:
        rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    return [tuple(row) for row in rows]


def _make_layouts(rng: random.Random, feed: Feed) -> list[list[list]]:
    """Generate tables, header row first, in every layout that ingestion must handle."""
    header = list(feed.titles)

    def make_table() -> list[list]:
        return [header, *_make_delivered_records(rng, feed, 12)]

    return [
        make_table(),
        make_table(),
        [row[::-1] for row in make_table()],
        [row[:2] + row[3:] for row in make_table()],
        [row[:1] for row in make_table()],
        [
            *make_table(),
            header,
            ["X-1"],
            ["X-2", *header],
            [*header, ""],
            [""] * len(header),
            [""],
        ],
        [[*row, "filiale"] for row in make_table()],
        [[*row, row[0]] for row in make_table()],
        [[header[0].upper(), *header[1:]], *make_table()],
        [[None, *header[1:], None], *make_table()],
        [header],
        [],
    ]


def _make_csv_files(rng: random.Random) -> dict[str, str]:
    files = {
        "notiz_day20.txt": 'kein "CSV',
        "Kunden_export_day21.csv": "kundennr\nA-1\n",
    }
    for feed in feeds.feeds_of(feeds.CORE):
        for file_index, table in enumerate(_make_layouts(rng, feed) * 2):
            line_end = rng.choice(["\n", "\r\n", "\r\n\r\n"])
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            buffer = io.StringIO()
            csv.writer(
                buffer, delimiter=";", lineterminator=line_end, quoting=quoting
            ).writerows(table)
            content = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
            prefix = rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"])
            files[f"{feed.file_prefix}_day{19 + file_index % 4}_{file_index}.csv"] = (
                prefix + content
            )
    return files


def _make_json_files(rng: random.Random) -> dict[str, str]:
    files = {"log.txt": "{}"}
    for feed in feeds.feeds_of(feeds.CRM):
        key = feed.dataset
        records = [
            dict(zip(feed.columns, r, strict=True))
            for r in _make_delivered_records(rng, feed, 60)
        ]
        mistyped_field = "amount" if feed.numeric else "postal_code"
        mistyped_records = [
            {mistyped_field: value, feed.id_column: "B-7"}
            for value in (1234, -5, "12.5", 10**20)
        ]
        valid_json = json.dumps({key: records[:5]})
        contents = [
            json.dumps({key: records[:30]}, indent=2, ensure_ascii=False),
            "\n"
            + json.dumps(
                {"page": {"a": [1]}, key: records[30:] + mistyped_records + [{}]}
            )
            + "\n",
            json.dumps({key: []}),
            json.dumps({key: [*records[:3], {"note": None}]}),
            json.dumps({key: [{feed.id_column.upper(): "B-1"}]}),
            json.dumps({key.upper(): records[:3]}),
            *(
                json.dumps({key: invalid})
                for invalid in (None, "", {}, [1], [records[0], None], [[]])
            ),
            json.dumps([{key: records[:3]}]),
            *(
                valid_json[:-1],
                valid_json[:40],
                valid_json + "x",
                valid_json + "]}",
                f"{valid_json},{valid_json}",
                "null",
                "",
            ),
            valid_json.replace('"', "'"),
        ]
        files |= {
            f"{key}_day{19 + n % 4}_{n}.json": content
            for n, content in enumerate(contents)
        }
    return files


def _make_paged_cells(rng: random.Random) -> list[tuple]:
    cells = [("anschreiben.pdf", 1, 0, None), ("liste.txt", 1, 1, ["Cust.No."])]
    for feed in feeds.feeds_of(feeds.PARTNER):
        for file_index, table in enumerate(
            [*_make_layouts(rng, feed), [[], [], ["x"]]]
        ):
            name = f"{feed.file_prefix}{file_index + 1:02d}_1.{'PDF' if file_index == 1 else 'pdf'}"
            cells += [(name, 1, 0, None), (name, 10, 0, None)]
            cells += [
                (name, 9 + i // 11 * 2, 1 + i % 11, row) for i, row in enumerate(table)
            ]
    rng.shuffle(cells)
    return cells


def _with_received_at(rng: random.Random, files: dict[str, str]) -> list[tuple]:
    return [
        (
            name,
            _MIDNIGHT + timedelta(days=rng.randrange(4), seconds=-rng.randrange(2)),
            content,
        )
        for name, content in files.items()
    ]
