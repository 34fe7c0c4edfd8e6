"""Workbooks as real files: read from a folder, reconciled, and delivered as files that open again."""

from __future__ import annotations

import os
from collections import Counter
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesrecon.plans import clubs, folders
from duesrecon.schemas import RESULT_HEADERS
from duesrecon.sources import workbooks as wb
from duesrecon.sources import xlsx
from duesrecon.sources.folders import read_folder, write_folder
from duesrecon.sources.tables import read_table
from tests.conftest import data_root

FILES = {"results.xlsx", "duplikate_medlemmer.xlsx", "duplikate_betalinger.xlsx", "invalid_birthdays.xlsx"}


@pytest.fixture(scope="module")
def books(spark) -> DataFrame:
    tables = [read_table(spark, os.path.join(data_root(), "sf0.001"), t).select("file_name", "content") for t in ("workbooks", "hand_workbooks")]
    return reduce(DataFrame.unionByName, tables).persist()


@pytest.fixture
def inbox(books, tmp_path) -> Path:
    for r in books.collect():
        path = tmp_path / "inn boks=1" / r.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(r.content)
    return tmp_path / "inn boks=1"


def test_a_folder_gives_the_rows_of_the_table(spark, books, inbox):
    (inbox / "~$open.xlsx").write_bytes(b"left by a spreadsheet program")
    (inbox / "notes.txt").write_text("no workbook")
    found = read_folder(spark, str(inbox))
    assert sorted(r.file_name for r in found.collect()) == sorted(r.file_name for r in books.collect())
    assert Counter(wb.scan_sheet(found, "members").collect()) == Counter(wb.scan_sheet(books, "members").collect())


def test_every_club_gets_files_that_replace_older_ones(spark, books, inbox, tmp_path):
    out = tmp_path / "ut"
    found = folders.reconcile_folder(spark, str(inbox), str(out)).collect()
    sources = sorted(r.file_name for r in books.collect())
    assert sorted((r.source, r.output) for r in found) == sorted((s, f) for s in sources for f in FILES)
    rec = clubs.club_reconciliation(spark, books)
    tables = {"results.xlsx": rec.result, "duplikate_medlemmer.xlsx": rec.duplicate_members, "duplikate_betalinger.xlsx": rec.duplicate_payments, "invalid_birthdays.xlsx": rec.invalid_birth_dates}
    counts = {(r.file_name, name): r["count"] for name, rows in tables.items() for r in rows.groupBy("file_name").count().collect()}
    for r in found:
        assert (out / "files" / r.source / r.output).read_bytes() == r.content
        sheet = xlsx.Workbook(r.content)
        header, *rows = [cells for _, cells in sheet.rows(sheet.sheet_names()[0])]
        assert len(rows) == r.row_count == counts.get((r.source, r.output), 0)
        if r.output == "results.xlsx":
            assert list(header.values()) == list(RESULT_HEADERS) and all(isinstance(row[3], xlsx.DateNumber) for row in rows)
    # One club less: its folder goes, and every other keeps exactly its four files.
    rest = tmp_path / "rest"
    for s in sources[1:]:
        (rest / s).parent.mkdir(parents=True, exist_ok=True)
        (rest / s).write_bytes((inbox / s).read_bytes())
    folders.reconcile_folder(spark, str(rest), str(out))
    assert sorted(str(p.relative_to(out / "files")) for p in out.glob("files/**/*") if p.is_file() and not p.name.startswith(".")) == sorted(f"{s}/{f}" for s in sources[1:] for f in FILES)


def test_a_workbook_without_a_sheet_stops_the_job(spark, inbox, tmp_path):
    content, _ = xlsx.build_workbook("Medlemmer", ["Medlemsnummer"], iter([]))
    (inbox / "broken.xlsx").write_bytes(content)
    with pytest.raises(Exception, match="broken.xlsx"):
        folders.reconcile_folder(spark, str(inbox), str(tmp_path / "ut"))


def test_names_must_be_different_and_stay_below_the_folder(spark, tmp_path):
    for names in (["a.xlsx", "a.xlsx"], ["../a.xlsx"], ["/a.xlsx"], ["b//a.xlsx"], [None]):
        files = spark.createDataFrame([(n,) for n in names], "file_name string").withColumn("content", F.lit(b"x"))
        with pytest.raises(ValueError, match="file names"):
            write_folder(files, str(tmp_path / "out"))
