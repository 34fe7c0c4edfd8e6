"""Spreadsheet reading and writing: a hand-written workbook, round trips and failures."""

from __future__ import annotations

import datetime
import io
import os
import zipfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duesrecon.plans import clubs, delivery
from duesrecon.schemas import MEMBER_HEADERS, RESULT_COLUMNS, RESULT_HEADERS
from duesrecon.sources import workbooks as wb
from duesrecon.sources import xlsx
from duesrecon.sources.sinks import export_workbooks
from tests.conftest import data_root
from tests.helpers import as_multiset, spark_rows

# A made-up club export written by hand: shared strings with a rich-text run, an inline
# string, sparse cells, a missing-value text in a numeric column and an extra sheet.
SHARED = (
    '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    "<si><t>Medlems nummer</t></si><si><t>BELØP</t></si><si><t>Periode</t></si><si><t>Innbetalt_Dato</t></si>"
    "<si><r><t>1.2.</t></r><r><t>2024</t></r></si><si><t>N/A</t></si></sst>"
)
PAY_SHEET = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>1190.5</v></c><c r="C2"><v>2024</v></c><c r="D2" t="s"><v>4</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>5</v></c><c r="C3"><v>2023</v></c><c r="D3" t="inlineStr"><is><t> 3.3.2023</t></is></c></row>'
    "</sheetData></worksheet>"
)
EMPTY_SHEET = (
    '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData/></worksheet>'
)


def hand_written_workbook() -> bytes:
    wb_xml = (
        '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Notater" sheetId="1" r:id="rId2"/><sheet name="Betalinger" sheetId="2" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", wb_xml)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", PAY_SHEET)
        z.writestr("xl/worksheets/sheet2.xml", EMPTY_SHEET)
    return out.getvalue()


def test_hand_written_workbook(spark):
    books = spark.createDataFrame([("club/a.xlsx", "a", hand_written_workbook())], "file_name string, club string, content binary")
    rows = sorted(tuple(r) for r in wb.scan_sheet(books, "payments").collect())
    assert rows == [
        ("club/a.xlsx", 2, 7, Decimal("1190.50"), 2024, "1.2.2024"),
        ("club/a.xlsx", 3, None, None, 2023, " 3.3.2023"),
    ]
    inventory = sorted(tuple(r) for r in wb.sheet_inventory(books).collect())
    assert inventory == [
        ("club/a.xlsx", "Betalinger", 2, 2, ["Medlems nummer", "BELØP", "Periode", "Innbetalt_Dato"]),
        ("club/a.xlsx", "Notater", 1, 0, []),
    ]


def test_missing_sheet_fails(spark):
    books = spark.createDataFrame([("club/a.xlsx", "a", hand_written_workbook())], "file_name string, club string, content binary")
    with pytest.raises(PySparkException):
        wb.scan_sheet(books, "members").collect()


def test_build_then_read_round_trip():
    rows = [[1, "Ola", Decimal("10.50"), None, True], [2, "Å  b", Decimal("-1.00"), "x", False]]
    content, n = xlsx.build_workbook("Ark", ["Id", "Navn", "Beløp", "Merknad", "Flagg"], iter(rows))
    assert n == 2
    book = xlsx.Workbook(content)
    got = list(book.rows("Ark"))
    assert got[0][1] == {0: "Id", 1: "Navn", 2: "Beløp", 3: "Merknad", 4: "Flagg"}
    assert [xlsx.as_integer(got[1][1][0]), got[1][1][1], xlsx.as_money(got[1][1][2]), got[1][1].get(3), got[1][1][4]] == rows[0]
    assert xlsx.as_money(got[2][1][2]) == Decimal("-1.00")


def test_file_name_must_end_in_xlsx():
    with pytest.raises(ValueError):
        from duesrecon.sources.sinks import check_xlsx_name

        check_xlsx_name("result.csv")


def cell_text(value):
    """A result value or a cell read back, as comparable text."""
    if isinstance(value, xlsx.DateNumber):
        return xlsx.as_padded_date(value)
    if isinstance(value, datetime.date):
        return value.strftime("%d.%m.%Y")
    return None if value is None else str(value)


@pytest.mark.parametrize("part_rows", [xlsx.MAX_SHEET_ROWS - 1, 7])
def test_result_workbooks_hold_the_result(spark, part_rows):
    data_dir = os.path.join(data_root(), "sf0.001")
    books = delivery.workbook_export(spark, data_dir, part_rows=part_rows).collect()
    result = delivery.result_sink(spark, data_dir)
    back = []
    for b in books:
        assert b.file_name.endswith(".xlsx")
        sheet = xlsx.Workbook(b.content)
        header, *rows = [cells for _, cells in sheet.rows(sheet.sheet_names()[0])]
        assert list(header.values()) == list(RESULT_HEADERS)
        assert len(rows) == b.row_count
        back += [tuple(cell_text(cells.get(i)) for i in range(len(header))) for cells in rows]
    assert len({b.file_name for b in books}) == len(books)
    for period in {b.period for b in books}:
        sizes = [b.row_count for b in sorted(books, key=lambda b: b.part) if b.period == period]
        assert [b.part for b in sorted(books, key=lambda b: b.part) if b.period == period] == list(range(1, len(sizes) + 1))
        assert all(n == part_rows for n in sizes[:-1]) and 0 < sizes[-1] <= part_rows
    assert Counter(back) == Counter(tuple(cell_text(v) for v in row) for row in result.select(*RESULT_COLUMNS).collect())


def test_quarantine_workbooks_always_delivered(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    files = {r.file_name: r.row_count for r in delivery.quarantine_workbook_export(spark, data_dir).collect()}
    sinks = {r.dataset: r.rows for r in delivery.quarantine_sink(spark, data_dir).collect()}
    assert files == {
        "duplikate_medlemmer.xlsx": sinks["duplicate_members"],
        "duplikate_betalinger.xlsx": sinks["duplicate_payments"],
        "invalid_birthdays.xlsx": sinks["invalid_birth_dates"],
    }


def test_club_summary_matches_club_reconciliation(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    result = clubs.reconcile_workbooks(spark, data_dir)
    summary = clubs.club_reconciliation_summary(spark, data_dir).collect()
    by_file = dict(result.groupBy("file_name").count().collect())
    for row in summary:
        assert row.result_rows == by_file.get(row.file_name, 0)
    scanned = clubs.workbook_scan_members(spark, data_dir).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in scanned} == {r.file_name: r.members_in for r in summary}


def test_each_club_reconciles_like_a_data_folder(spark, tmp_path):
    """Every file reconciled alone equals the SQL statement of the rules over its sheets."""
    import duckdb

    from duesrecon.plans import statements as S

    data_dir = os.path.join(data_root(), "sf0.1")
    result = clubs.reconcile_workbooks(spark, data_dir)
    members, fees, payments = clubs.club_tables(spark, data_dir)
    names = [r.file_name for r in spark.read.parquet(f"{data_dir}/workbooks.parquet").select("file_name").collect()]
    for name in names:
        con = duckdb.connect()
        for label, df in (("members", members), ("fees", fees), ("payments", payments)):
            path = str(tmp_path / f"{label}-{abs(hash(name))}")
            df.where(F.col("file_name") == name).drop("file_name").write.mode("overwrite").parquet(path)
            con.execute(f"CREATE VIEW {label} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = as_multiset(con.execute(S.RECONCILE_PAYMENTS_SQL).fetchall())
        got = as_multiset(spark_rows(result.where(F.col("file_name") == name).drop("file_name")))
        assert got == want, name


def test_identical_rows_stay_in_one_workbook_and_a_full_sheet_fails(spark, monkeypatch):
    df = spark.range(25_000).select((F.col("id") % 2).alias("g"), F.lit("same").alias("v"))
    books = export_workbooks(df, ["g"], F.lit("out.xlsx"), ["V"], "Ark", columns=["v"]).collect()
    assert sorted((b.g, b.row_count) for b in books) == [(0, 12_500), (1, 12_500)]
    monkeypatch.setattr(xlsx, "MAX_SHEET_ROWS", 51)
    assert xlsx.build_workbook("Ark", ["V"], iter([["same"]] * 50))[1] == 50
    with pytest.raises(ValueError, match="50 data rows"):
        xlsx.build_workbook("Ark", ["V"], iter([["same"]] * 51))


def test_control_characters_survive_a_round_trip():
    # Made-up texts with characters that XML cannot hold.
    texts = ["a\x00b", "line\r\nnext\tcell", "_x0041_", "__x000D_", "\uffff", "x_", " å "]
    content, _ = xlsx.build_workbook("Ark", texts, iter([texts]))
    assert [list(cells.values()) for _, cells in xlsx.Workbook(content).rows("Ark")] == [texts, texts]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ("dd.mm.yyyy", True), ("d/m/yy h:mm", True), ("[$-414]d. mmmm yyyy;@", True), ("mmm", True), ("m", True),
        ("h:mm", False), ("mm:ss", False), ("[h]:mm", False), ("[mm]:ss", False), ("h:mm AM/PM", False), ("General", False),
        ('"kr" #,##0.00;[Red]-"kr" #,##0.00', False), ('"medl. "0', False), ("0\\d", False), ("[Red]0", False), ("0.00E+00", False),
    ],
)
def test_formats_that_show_a_date(code, expected):
    assert xlsx.shows_date(code) is expected


def test_day_numbers_in_both_date_systems():
    assert xlsx.shown_date("1", False) == (1900, 1, 1)
    assert xlsx.shown_date("59", False) == (1900, 2, 28)
    assert xlsx.shown_date("60", False) == (1900, 2, 29)
    assert xlsx.shown_date("61", False) == (1900, 3, 1)
    assert xlsx.shown_date("32874.75", False) == (1990, 1, 1)
    assert xlsx.shown_date("31412", True) == (1990, 1, 1)
    assert xlsx.shown_date("-1", False) is None
    assert xlsx.shown_date("99999999999", False) is None


def test_date_cells_read_like_typed_dates(spark):
    days = [datetime.date(1990, 1, 1), datetime.date(1900, 2, 28), datetime.date(1900, 3, 1), datetime.date(1850, 5, 4)]
    rows = [[i, "A", "B", day, "K", "Senior", "Vei 1", 1234, "Oslo", "mark"] for i, day in enumerate(days)]
    typed = [[*row[:3], f"{row[3].day}.{row[3].month}.{row[3].year}", *row[4:]] for row in rows]
    found = []
    for some in (rows, typed):
        content, _ = xlsx.build_workbook("Medlemmer", [*MEMBER_HEADERS, None], iter(some))
        books = spark.createDataFrame([("a.xlsx", content)], "file_name string, content binary")
        found.append(sorted(wb.scan_sheet(books, "members").collect()))
    assert found[0] == found[1]
    assert [r.birth_date for r in found[0]] == ["1.1.1990", "28.2.1900", "1.3.1900", "4.5.1850"]


def test_header_gaps_keep_their_columns(spark):
    content, _ = xlsx.build_workbook("Ark", ["Medlems nummer", None, "BELØP"], iter([]))
    books = spark.createDataFrame([("a.xlsx", content)], "file_name string, content binary")
    assert [r.headers for r in wb.sheet_inventory(books).collect()] == [["Medlems nummer", "BELØP"]]
    assert [tuple(r)[2:] for r in wb.header_cells(books).collect()] == [(1, "Medlems nummer", "Medlemsnummer"), (3, "BELØP", "Beløp")]


def test_hand_kept_workbooks_reconcile_their_members(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    result = clubs.reconcile_hand_workbooks(spark, data_dir)
    files = spark.read.parquet(f"{data_dir}/hand_workbooks.parquet")
    assert result.select("file_name").distinct().count() == files.count()
    assert result.where(~F.col("paid_date").rlike(r"^[0-9]{5}")).count() == result.where("paid_date is not null").count()


def test_one_pass_decoding_equals_per_sheet_scans(spark):
    books = spark.read.parquet(os.path.join(data_root(), "sf0.01", "workbooks.parquet"))
    decoded = wb.scan_all_sheets(books)
    for table in ("members", "fees", "payments"):
        one_pass = as_multiset(spark_rows(wb.sheet_rows(decoded, table)))
        per_sheet = as_multiset(spark_rows(wb.scan_sheet(books, table)))
        assert one_pass == per_sheet, table


def test_club_fee_differences_against_a_direct_computation(spark):
    from decimal import Decimal

    import pyarrow.parquet as pq

    data_dir = os.path.join(data_root(), "sf0.1")

    def tier(t):
        return None if t is None else t.replace(" ", "").capitalize()

    federation = {}
    for r in pq.read_table(os.path.join(data_dir, "fees.parquet")).to_pylist():
        period = -1 if r["period"] is None else r["period"]
        fee = Decimal("-1.00") if r["fee"] is None else r["fee"]
        federation.setdefault((tier(r["member_type"]), period), set()).add(fee)
    want = []
    for r in clubs.workbook_scan_fees(spark, data_dir).collect():
        period = -1 if r.period is None else r.period
        fee = Decimal("-1.00") if r.fee is None else r.fee
        fees = sorted(federation.get((tier(r.member_type), period), set()))
        want.append((r.file_name, tier(r.member_type), period, fee, tuple(fees), fee in fees))
    got = [
        (r.file_name, r.member_type, r.period, r.club_fee, tuple(r.federation_fees), r.matches_federation)
        for r in clubs.club_fee_differences(spark, data_dir).collect()
    ]
    assert as_multiset(got) == as_multiset(want)
