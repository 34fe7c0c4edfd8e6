"""Writers replace older content, also with empty datasets, and read back intact."""

from __future__ import annotations

from pyspark.sql import functions as F

from duesrecon.plans import delivery
from duesrecon.schemas import MEMBERS, PAYMENTS, RESULT
from duesrecon.sources import xlsx
from duesrecon.sources.sinks import in_parts, read_dataset, write_dataset


def test_empty_dataset_replaces_older_content(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    rows = [(1, None, 2024, "1.1.2024"), (None, None, None, None)]
    write_dataset(spark.createDataFrame(rows, PAYMENTS), path)
    assert read_dataset(spark, path, PAYMENTS).count() == 2
    write_dataset(spark.createDataFrame([], PAYMENTS), path)
    back = read_dataset(spark, path, PAYMENTS)
    assert back.count() == 0 and back.schema == PAYMENTS


def test_partitioned_result_round_trip_and_empty_replacement(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    path = str(tmp_path / "result")
    row = ("1.1.2024", 2024, 5, dt.date(2000, 1, 1), 24, "18-60", "A", "B", "K", "S", -1, "C", None, "Senior", True,
           Decimal("950.00"), Decimal("-1.00"), True, Decimal("951.00"))
    df = spark.createDataFrame([row, row], RESULT)
    write_dataset(df, path, ["period"])
    back = read_dataset(spark, path, RESULT)
    assert back.columns == [f.name for f in RESULT.fields]
    assert sorted(tuple(r) for r in back.collect()) == [row, row]
    write_dataset(spark.createDataFrame([], RESULT), path, ["period"])
    assert read_dataset(spark, path, RESULT).count() == 0


def test_a_quarantine_beyond_one_sheet_goes_to_several_files(spark, tmp_path):
    members = [(i // 2, "A", "B", "1.1.2000", "K", "Senior", None, 1, "C") for i in range(10)] + [(100, "A", "B", "never", "K", "Senior", None, 1, "C")]
    spark.createDataFrame(members, MEMBERS).repartition(3).write.parquet(f"{tmp_path}/members.parquet")
    spark.createDataFrame([(7, None, 2024, "1.1.2024")], PAYMENTS).write.parquet(f"{tmp_path}/payments.parquet")
    found = {r.file_name: r for r in delivery.quarantine_workbook_export(spark, str(tmp_path), part_rows=4).collect()}
    assert {name: r.row_count for name, r in found.items()} == {
        "duplikate_medlemmer.xlsx": 4, "duplikate_medlemmer_2.xlsx": 4, "duplikate_medlemmer_3.xlsx": 2, "duplikate_betalinger.xlsx": 0, "invalid_birthdays.xlsx": 1
    }
    cells = [row for name, r in found.items() if "medlemmer" in name for _, row in list(xlsx.Workbook(r.content).rows("Sheet1"))[1:]]
    assert sorted(int(row[0]) for row in cells) == [i // 2 for i in range(10)]


def test_rows_are_worked_out_once_and_dealt_into_full_parts(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(0, 1_000, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("period"), "id").write.parquet(source)
    for part_rows in (100, 1_000):
        parts = in_parts(spark.read.parquet(source), "period", part_rows, str(tmp_path / f"rows{part_rows}"))
        assert all(f"rows{part_rows}" in name for name in parts.inputFiles())
        sizes = {(r.period, r.part): r["count"] for r in parts.groupBy("period", "part").count().collect()}
        assert sorted(r.id for r in parts.collect()) == list(range(1_000))
        for period, rows in ((None, 334), (1, 333), (2, 333)):
            full = {(period, i + 1): part_rows for i in range(rows // part_rows)}
            assert {k: n for k, n in sizes.items() if k[0] == period} == full | {(period, len(full) + 1): rows % part_rows}
