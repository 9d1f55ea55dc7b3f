"""Tests for the source file readers. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import zlib
from functools import partial

import pytest

from einklang import feeds
from einklang.operators.frames import constant_table
from einklang.session import run_concurrently, clone_session
from einklang.sources.bulk import read_csv_export, read_json_lines
from einklang.sources.deliveries import filter_accepted, parse_deliveries
from einklang.sources.inputs import read_deliveries, read_table
from einklang.sources.jdbc import build_range_predicates
from einklang.sources.large_documents import _split_into_chunks, read_document
from einklang.sources.pdf import extract_tables
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    draw_pdf_table,
    to_sorted_rows,
    make_pdf,
    stages_run,
)

FILES_SCHEMA = "file_name STRING, content STRING"


def parsed(spark, feed, *contents):
    files = [
        (f"{feed.file_prefix}{index}", content)
        for index, content in enumerate(contents)
    ]
    return parse_deliveries(feed, constant_table(spark, files, FILES_SCHEMA))


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(2)
    records = [
        tuple(
            "".join(rng.choices('ab;"\\\r\n ü😀', k=rng.randrange(1, 6)))
            for _ in range(7)
        )
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [feeds.CORE_CUSTOMERS.columns, *records]
    )
    df = filter_accepted(parsed(spark, feeds.CORE_CUSTOMERS, buffer.getvalue()))
    assert_same_rows(
        df.drop("source_file"), [(*r, n) for n, r in enumerate(records, 1)]
    )


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    long_field = '"' + 'x""\n' * 100_000 + '"'
    wide_record = ";".join(['"x"'] * 50_000)
    df = parsed(
        spark, feeds.CORE_CUSTOMERS, f"kundennr;ort\n1;{long_field}\n{wide_record}\n"
    )
    assert_same_rows(
        df.selectExpr("outcome", "length(ort)"), [("loaded", 300_000), ("too_long", 1)]
    )


def test_unbalanced_quote_does_not_consume_subsequent_records(spark):
    df = filter_accepted(
        parsed(spark, feeds.CORE_CUSTOMERS, 'kundennr;ort\n1;5" Rohr\n2;b"\n3;"offen\n')
    )
    assert_same_rows(df.select("ort"), [('5" Rohr',), ('b"',), ('"offen',)])


def test_csv_rejections_include_reason_and_content(spark):
    df = parsed(
        spark, feeds.CORE_CUSTOMERS, "", "ort;ort\n", "ort;zweig\nx;y", "ort\na\nb;c\n"
    )
    assert_same_rows(
        df.filter("rejection IS NOT NULL").select("rejection.*"),
        [
            ("kunden_export0", "no header", ""),
            ("kunden_export1", "repeated title", "ort;ort\n"),
            ("kunden_export2", "unknown title: zweig", "ort;zweig\nx;y"),
            ("kunden_export3", "2 fields under a header of 1", "b;c"),
        ],
    )


def test_json_amounts_must_be_numbers_and_are_not_rounded(spark):
    amounts = [0.1 + 0.2, 7, -1e-7, 1e300, "12.5", True, None, [1]]
    records = [
        {"contract_id": index, "amount": amount} for index, amount in enumerate(amounts)
    ]
    df = parsed(spark, feeds.CRM_CONTRACTS, json.dumps({"contracts": records}))
    expected = [0.1 + 0.2, 7.0, -1e-7, 1e300, None, None, None, None]
    assert to_sorted_rows(df.select("contract_id", "amount")) == [
        (str(n), a) for n, a in enumerate(expected)
    ]


def test_json_rejections_include_reason(spark):
    df = parsed(
        spark,
        feeds.CRM_CUSTOMERS,
        '{"customers": [',
        '{"x": []}',
        '{"customers": [{"k": 1}]}',
    )
    assert_same_rows(
        df.select("rejection.reason"),
        [
            ("not a valid JSON object",),
            ("no array of records under customers",),
            ("unknown key: k",),
        ],
    )


def extract_document_tables(spark, *documents):
    files = [(str(index), document) for index, document in enumerate(documents)]
    return extract_tables(
        constant_table(spark, files, "file_name STRING, content BINARY")
    )


def test_pdf_rows_are_reconstructed_regardless_of_cell_drawing_order(spark):
    page = rb"""2 J 0.57 w BT /F1 14.00 Tf ET BT 31.18 548.56 Td (Titel: 1 2 3 4 re) Tj ET
        99.21 510.24 127.56 -19.84 re S q BT 102.05 497.62 Td 0 g (M\374ller \(\200\) \\ (1)) Tj ET Q
        28.35 510.24 70.87 -19.84 re S
        28.35 532.92 70.87 -22.68 re S BT 31.18 518.58 Td (Cust.No.) Tj ET
        99.21 532.92 127.56 -22.68 re S BT 1 0 0 1 102.05 518.58 Tm (Name) Tj ET
        99.21 460.40 127.56 30.00 re S BT 102.05 480 Td (zwei) Tj ET BT 102.05 465 Td (Zeilen) Tj ET"""
    assert_same_rows(
        extract_document_tables(
            spark, make_pdf(b"BT 10 10 Td (Deckblatt) Tj ET", page)
        ).drop("unreadable"),
        [
            ("0", 1, 0, None),
            ("0", 2, 1, ["Cust.No.", "Name"]),
            ("0", 2, 2, ["", "Müller (€) \\ (1)"]),
            ("0", 2, 3, [None, "zwei\nZeilen"]),
        ],
    )


def test_unreadable_pdfs_yield_no_table_and_do_not_affect_valid_files(spark):
    page = draw_pdf_table([["a"]])
    valid_pdf = make_pdf(page)
    corrupt_pdf = valid_pdf.replace(zlib.compress(page), b"not deflated")
    unreadable_pdfs = [
        b"",
        valid_pdf[:90],
        corrupt_pdf,
        valid_pdf.replace(b"/Catalog", b"/Catalog /ToUnicode 9 0 R"),
    ]
    expected = [(str(n), 1, 0, None) for n in range(4)] + [("4", 1, 1, ["a"])]
    cells_df = extract_document_tables(spark, *unreadable_pdfs, valid_pdf)
    assert_same_rows(cells_df.drop("unreadable"), expected)
    assert cells_df.filter("unreadable IS NOT NULL").count() == 4


def test_pdf_with_unsupported_text_operators_is_rejected_with_specific_reason(spark):
    page = draw_pdf_table([feeds.PARTNER_CUSTOMERS.titles, ["C-1", "Mueller"]])
    text_ops = [
        b"[(M)-20(ueller)] TJ",
        b"<4D> Tj",
        b"(M) Tj 5 0 Td (ueller) Tj",
        b"(M) Tj (u) Tj",
        b"(M) '",
    ]
    files = [
        (
            f"partner_export_day0{n}.pdf",
            make_pdf(page.replace(b"(Mueller) Tj", text_op)),
        )
        for n, text_op in enumerate([*text_ops, b"1 1 Td (M) Tj", b"(O'Neil TJ) Tj"])
    ]
    cells_df = extract_tables(
        constant_table(spark, files, "file_name STRING, content BINARY")
    )
    df = parse_deliveries(feeds.PARTNER_CUSTOMERS, cells_df).selectExpr(
        "name", "left(rejection.reason, 18)"
    )
    assert_same_rows(df, [(None, "the PDF shows text")] * 6 + [("O'Neil TJ", None)])


def test_drop_folder_reader_preserves_file_names_and_content(spark, tmp_path):
    (tmp_path / "source_a").mkdir()
    (tmp_path / "source_a" / "kunden_export 1+1%.csv").write_bytes(
        "\ufeffort\r\nBrück".encode()
    )
    files_df = read_table(spark, f"drop:{tmp_path}", "source_a_files").drop(
        "received_at"
    )
    assert_same_rows(files_df, [("kunden_export 1+1%.csv", "\ufeffort\r\nBrück")])
    with pytest.raises(ValueError, match="deliveries only"):
        read_table(spark, f"drop:{tmp_path}", "raw_source_a_customers")


@pytest.mark.parametrize(
    ("feed", "content"),
    [
        (feeds.CORE_CUSTOMERS, "ort\nBrück"),
        (feeds.CRM_CUSTOMERS, '{"customers": [{"city": "Brück"}]}'),
    ],
)
def test_non_utf8_file_is_rejected(spark, tmp_path, feed, content):
    (tmp_path / feed.source).mkdir()
    (tmp_path / feed.source / feed.file_prefix).write_bytes(content.encode("latin-1"))
    df = parse_deliveries(feed, read_deliveries(spark, f"drop:{tmp_path}", feed.source))
    assert [row[:2] for row in to_sorted_rows(df.select("rejection.*"))] == [
        (feed.file_prefix, "not UTF-8")
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_bulk_csv_resolves_columns_by_name_and_pads_short_records(
    spark, tmp_path, line_breaks
):
    (tmp_path / "a.csv").write_text(
        'ort;kundennr;plz\n"a;""b""";A-1;n/a\n\nHalle;A-2\n'
    )
    df = read_csv_export(
        spark, str(tmp_path), feeds.CORE_CUSTOMERS, line_breaks=line_breaks
    )
    assert_same_rows(
        df.select("kundennr", "nachname", "plz", "ort", "source_file"),
        [("A-1", None, None, 'a;"b"', "a.csv"), ("A-2", None, None, "Halle", "a.csv")],
    )


def test_bulk_csv_fails_on_extra_fields_and_unknown_columns(spark, tmp_path):
    (tmp_path / "long.csv").write_text("kundennr;ort\nA-1;Halle;zu viel\n")
    (tmp_path / "other.csv").write_text("kundennr;zweig\n")
    with pytest.raises(Exception, match="longer than its header"):
        read_csv_export(spark, str(tmp_path / "long.csv"), feeds.CORE_CUSTOMERS).select(
            "ort"
        ).collect()
    with pytest.raises(ValueError, match="zweig"):
        read_csv_export(spark, str(tmp_path / "other.csv"), feeds.CORE_CUSTOMERS)


def test_bulk_json_lines(spark, tmp_path):
    (tmp_path / "b.json").write_text('{"amount": 1.5, "contract_id": "BV-1"}\n')
    df = read_json_lines(spark, str(tmp_path), feeds.CRM_CONTRACTS)
    assert_same_rows(df, [("BV-1", None, None, None, 1.5, None, "b.json")])


@pytest.mark.parametrize("indent", [None, 2])
def test_json_lines_reader_rejects_wrapped_document(spark, tmp_path, indent):
    (tmp_path / "b.json").write_text(
        json.dumps({"customers": [{"customer_id": "B-1"}]}, indent=indent)
    )
    with pytest.raises(Exception, match="no record of known keys"):
        read_json_lines(spark, str(tmp_path), feeds.CRM_CUSTOMERS).collect()


@pytest.mark.parametrize("indent", [None, 2])
def test_large_document_is_read_across_multiple_partitions(spark, tmp_path, indent):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('{}[]",\\\n ü😀', k=rng.randrange(12))) for _ in range(300)
    ]
    records = [
        {"contract_id": text, "amount": n / 7}
        for n, text in enumerate([*texts, "}" * 3_000])
    ]
    document = {
        "pages": [{"no": 1}, {"no": 2}],
        "contracts": records,
        "old": {"contracts": records[:3]},
    }
    (tmp_path / "contracts.json").write_text(
        json.dumps(document, indent=indent) + "\n" * bool(indent)
    )
    split_session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    df = read_document(
        split_session, str(tmp_path / "contracts.json"), feeds.CRM_CONTRACTS
    )
    assert_same_rows(
        df.select("contract_id", "amount"),
        [tuple(record.values()) for record in records],
    )


def test_nested_records_are_read_intact_with_few_non_record_chunks(spark, tmp_path):
    values = [
        ["a", "]"],
        {"x": {"y": "}"}},
        [{"n": 1}, {"n": 2}, {"n": [{}, {}]}],
        "plain",
    ]
    records = [
        {"customer_id": f"B-{n}", "city": values[n % 4], "email": '"[{'}
        for n in range(200)
    ]
    content = json.dumps(
        {"customers": records, "old": {"pages": [{"no": n} for n in range(100)]}}
    )
    (path := tmp_path / "customers.json").write_text(content)
    split_session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    df = read_document(split_session, str(path), feeds.CRM_CUSTOMERS).drop(
        "source_file"
    )
    assert_same_rows(
        df,
        filter_accepted(parsed(spark, feeds.CRM_CUSTOMERS, content)).select(
            *df.columns
        ),
    )
    assert (
        _split_into_chunks(split_session, str(path))[0].filter("NOT is_record").count()
        < 10
    )


def test_flat_records_are_shuffled_once_even_when_some_contain_braces(spark, tmp_path):
    records = [
        {"customer_id": f"B-{n}", "city": "Halle" if n % 1_000 else "}"}
        for n in range(5_000)
    ]
    (path := tmp_path / "customers.json").write_text(json.dumps({"customers": records}))
    with stages_run(spark) as stages:
        df = read_document(spark, str(path), feeds.CRM_CUSTOMERS)
    assert_same_rows(
        df.select("customer_id", "city"), [tuple(record.values()) for record in records]
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(records)
    assert sum(stage.inputRecords() for stage in stages) < 7 * len(records)


@pytest.mark.parametrize("split_bytes", ["700", "1m"])
def test_record_like_strings_and_nested_values_are_not_split_into_records(
    spark, tmp_path, split_bytes
):
    nested = [{"customer_id": "inside"}] * 6
    edge_cases = [
        "},{" * 8,
        nested,
        [["},{"]] * 6,
        ["},{"] * 6,
        json.dumps(nested),
        {"x": nested},
        "\\",
        "[",
        "\\}",
    ]
    flat_records = [{"customer_id": "B-1", "city": ""}] * 3 + [
        {},
        {"customer_id": None, "city": None},
    ]
    records = [
        record
        for city in edge_cases
        for record in (*flat_records, {"city": city}, *flat_records)
    ]
    ignored_records = [*nested, {"note": "}"}, *nested]
    content = json.dumps(
        {
            "before": ignored_records,
            "customers": records,
            "after": {"customers": ignored_records},
        }
    )
    (path := tmp_path / "customers.json").write_text(content)
    split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    df = read_document(split_session, str(path), feeds.CRM_CUSTOMERS).drop(
        "source_file"
    )
    assert_same_rows(
        df,
        filter_accepted(parsed(spark, feeds.CRM_CUSTOMERS, content)).select(
            *df.columns
        ),
    )
    assert df.count() == len(records)


def test_large_document_rejection_reasons_match_delivery_parser(spark, tmp_path):
    expected_reasons = {
        b"": "no",
        b'{"customers": [{}, {}]': "not a valid JSON",
        b'{"customers": [{}, {"city": "a" "b"}, {}]}': "not a valid JSON",
        b'{"customers": [], "x": {}, {}}': "not a valid JSON",
        b'{"customers": [{}, {"city": [{}}], {}]}': "not a valid JSON",
        b'{"customers": [{}, {}, {"city" 1}, {}, {}]}': "not a valid JSON",
        b'{"customers": [{}, {}, {"fax": 1}, {}, {}]}': "unknown key: fax",
        b'{"contracts": [{}, {}]}': "no array of records",
        b'{"customers": [{}, {}, {"note": 1}]}': "unknown key: note",
        b'{"customers": [{}, {"city": "Br\xfcck"}]}': "not UTF-8",
    }

    def assert_rejected(index: int, content: bytes) -> None:
        (tmp_path / f"{index}.json").write_bytes(content)
        with pytest.raises(ValueError, match=f"refused: {expected_reasons[content]}"):
            read_document(spark, str(tmp_path / f"{index}.json"), feeds.CRM_CUSTOMERS)

    run_concurrently(
        spark,
        *(partial(assert_rejected, *case) for case in enumerate(expected_reasons)),
    )


def test_json_that_closes_the_parser_wrapper_is_rejected(spark):
    df = parsed(
        spark, feeds.CRM_CUSTOMERS, '{"customers":[{"customer_id":"B-1"}]}],"x":[1'
    )
    assert_same_rows(df.select("rejection.reason"), [("not a valid JSON object",)])


@pytest.mark.parametrize("borders", [[], ["B"], ["A-3", "A-6", "B"]])
def test_jdbc_range_predicates_match_each_row_exactly_once(spark, borders):
    count_expr = " + ".join(
        f"int(({predicate}) IS TRUE)"
        for predicate in build_range_predicates("value", borders)
    )
    assert set(
        evaluate_expression(spark, count_expr, [None, "", "A-3", "A-5", "B", "Z"])
    ) == {1}
