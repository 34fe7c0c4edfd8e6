"""Writers: Parquet datasets that replace older content, and spreadsheet deliveries.

Every write uses overwrite mode, so a rerun after a stop leaves the same outputs, and an
empty DataFrame still replaces what was there.  Reading back always uses the declared schema,
which also restores the type and position of a partition column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from duesrecon.sources import xlsx

EXPORT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to ``path``, replacing all earlier content."""
    # A session may ask to replace only the partitions present in ``df``; here all content goes.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by :func:`write_dataset` with its declared columns and order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def in_parts(df: DataFrame, group: str, part_rows: int, folder: str) -> DataFrame:
    """``df`` with a column ``part`` that splits each ``group`` into parts of ``part_rows`` rows, from 1; only the last is shorter.

    The rows are written to ``folder`` first, so they are worked out once.  A part is a run of written rows:
    only the rows of tasks in which a part begins are numbered, without their other columns.
    """
    numbered = df.withColumn("__row", F.monotonically_increasing_id())
    rows = read_dataset(df.sparkSession, write_dataset(numbered, folder), numbered.schema)
    # The upper bits of a row's number are those of the task that wrote it.
    places = rows.select(F.col(group).alias("__group"), F.shiftright("__row", 33).alias("__task"), "__row")
    counts = places.groupBy("__group", "__task").agg(F.count(F.lit(1)).alias("__n"))
    if counts.groupBy("__group").agg(F.sum("__n").alias("__n")).where(F.col("__n") > part_rows).isEmpty():
        return rows.select(*df.columns, F.lit(1).alias("part"))
    # A null group is a group of its own, also in windows.
    before = Window.partitionBy("__group").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    cut = starts.where(F.ceil(F.col("__start") / part_rows) * part_rows < F.col("__start") + F.col("__n"))
    cut = cut.select(F.col("__group").alias("__of"), F.col("__task").alias("__in"), "__start")
    within = places.join(F.broadcast(cut), F.col("__group").eqNullSafe(F.col("__of")) & (F.col("__task") == F.col("__in")))
    place = F.col("__start") + F.row_number().over(Window.partitionBy("__group", "__task").orderBy("__row")) - 1
    firsts = within.withColumn("__place", place).where(F.col("__place") % part_rows == 0).groupBy("__group").agg(F.collect_list("__row").alias("__firsts"))
    joined = rows.join(F.broadcast(firsts), F.col(group).eqNullSafe(F.col("__group")))
    return joined.select(*df.columns, F.size(F.filter("__firsts", lambda first: first <= F.col("__row"))).alias("part"))


def check_xlsx_name(name: str) -> str:
    if not name.endswith(".xlsx"):
        raise ValueError(f"workbook file name must end with .xlsx: {name!r}")
    return name


def export_workbooks(
    df: DataFrame,
    group_columns: Sequence[str],
    file_name: F.Column,
    headers: Sequence[str],
    sheet_name: str,
    columns: Sequence[str] | None = None,
    marker_column: str | None = None,
) -> DataFrame:
    """One workbook per group: ``(group columns..., file_name, row_count, content)``.

    ``file_name`` is a column expression evaluated per row (constant within a group).  One task
    builds a workbook, reading its rows batch by batch.  A sheet holds at most 1,048,575 data rows;
    a larger group fails the job with an error that names its file.  Rows where ``marker_column``
    is true only make sure their group exists and are not written, so an empty dataset still
    gets a workbook with its header row.
    """
    columns = list(columns or [c for c in df.columns if c not in group_columns and c != marker_column])
    if len(columns) != len(headers):
        raise ValueError("one header per exported column is needed")
    marker = F.col(marker_column) if marker_column else F.lit(False)
    keys = [f"__group{i}" for i in range(len(group_columns))]
    data = df.select(
        *[F.col(f"`{g}`").alias(k) for g, k in zip(group_columns, keys)], file_name.alias("__file"), marker.alias("__marker"),
        *[F.col(f"`{c}`").alias(f"__cell{i}") for i, c in enumerate(columns)],
    )
    out_schema = T.StructType([*[df.schema[c] for c in group_columns], *EXPORT.fields])
    arrow_schema = to_arrow_schema(out_schema)
    first_cell = len(keys) + 2

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = next(batches)
        *group, name = [head.column(i)[0].as_py() for i in range(len(keys) + 1)]
        check_xlsx_name(name)

        def rows() -> Iterator[tuple]:
            for batch in chain([head], batches):
                cells = zip(*[c.to_pylist() for c in batch.columns[first_cell:]])
                for is_marker, row in zip(batch.column(first_cell - 1).to_pylist(), cells):
                    if not is_marker:
                        yield row

        try:
            content, n = xlsx.build_workbook(sheet_name, headers, rows())
        except ValueError as error:
            raise ValueError(f"{name}: {error}") from error
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip([*group, name, n, content], arrow_schema)], schema=arrow_schema)

    return data.groupBy(*keys).applyInArrow(build, out_schema)
