"""Club spreadsheet exports as Spark tables.

The ``workbooks`` table holds one complete .xlsx file per row.  Files are spread over tasks
by a hash shuffle on the file name and each task decodes its files with ``mapInArrow``, so
decoding runs in parallel on the executors; a single file is the unit of work because the
format cannot be split.  The output is an ordinary typed DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesrecon.functions.text import capitalize_name, clean_text
from duesrecon.schemas import (
    FEE_HEADERS,
    FEE_SHEET,
    FEES,
    MEMBER_HEADERS,
    MEMBER_SHEET,
    MEMBERS,
    PAYMENT_HEADERS,
    PAYMENT_SHEET,
    PAYMENTS,
)
from duesrecon.sources import xlsx

SHEETS = {
    "members": (MEMBER_SHEET, MEMBER_HEADERS, MEMBERS),
    "fees": (FEE_SHEET, FEE_HEADERS, FEES),
    "payments": (PAYMENT_SHEET, PAYMENT_HEADERS, PAYMENTS),
}

# How cells that show a date enter the text columns for dates; typed text stays as it is.
DATE_TEXTS = {"birth_date": xlsx.as_short_date, "paid_date": xlsx.as_padded_date}

# Workbook bytes that one decoding task should get.
TASK_BYTES = 32 << 20


def spread_files(workbooks: DataFrame) -> DataFrame:
    """One shuffle on the file name so that files are decoded by many tasks at once.

    Decoding is CPU work per file, so the partition count follows the number of files (twice
    it, to limit hash collisions; at most four per core, or one per ``TASK_BYTES`` where that is more)
    and is fixed, so adaptive execution
    does not merge small partitions of large-to-decode files.
    """
    files, size = workbooks.agg(F.count(F.lit(1)), F.sum(F.octet_length("content"))).first()
    cores = workbooks.sparkSession.sparkContext.defaultParallelism
    return workbooks.repartition(max(1, min(2 * files, max(4 * cores, (size or 0) // TASK_BYTES))), "file_name")


def _converter(field: T.StructField):
    if field.name in DATE_TEXTS:
        return DATE_TEXTS[field.name]
    data_type = field.dataType
    if isinstance(data_type, T.StringType):
        return xlsx.as_text
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return xlsx.as_integer
    if isinstance(data_type, T.DecimalType):
        return xlsx.as_money
    raise TypeError(data_type.simpleString())


def _sheet_decoder(sheet: str, headers: Sequence[str], schema: T.StructType):
    out_schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("row_number", T.IntegerType()), *schema.fields]
    )
    arrow_schema = pa.schema(
        [pa.field("file_name", pa.string()), pa.field("row_number", pa.int32())]
        + [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    )
    converters = [_converter(f) for f in schema.fields]
    names = [f.name for f in schema.fields]
    wanted = list(headers)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column("file_name").to_pylist()
            contents = batch.column("content").to_pylist()
            for file_name, content in zip(files, contents):
                book = xlsx.Workbook(content)
                if sheet not in book.sheet_names():
                    raise ValueError(f"{file_name}: sheet {sheet!r} is missing")
                rows = book.rows(sheet)
                first = next(rows, None)
                header_cells = first[1] if first else {}
                position = {}
                for col, value in header_cells.items():  # columns without a header are ignored
                    position.setdefault(capitalize_name(str(value)), col)
                missing = [h for h in wanted if h not in position]
                if missing:
                    raise ValueError(f"{file_name}: sheet {sheet!r} lacks headers {missing}")
                cols = [position[h] for h in wanted]
                out: dict[str, list] = {"file_name": [], "row_number": [], **{n: [] for n in names}}
                for row_number, cells in rows:
                    out["file_name"].append(file_name)
                    out["row_number"].append(row_number)
                    for name, col, conv in zip(names, cols, converters):
                        out[name].append(conv(cells.get(col)))
                    if len(out["file_name"]) >= 10_000:
                        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                        out = {k: [] for k in out}
                if out["file_name"]:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return decode, out_schema


def _arrow_type(data_type: T.DataType) -> pa.DataType:
    if isinstance(data_type, T.StringType):
        return pa.string()
    if isinstance(data_type, T.IntegerType):
        return pa.int32()
    if isinstance(data_type, T.LongType):
        return pa.int64()
    if isinstance(data_type, T.DecimalType):
        return pa.decimal128(data_type.precision, data_type.scale)
    raise TypeError(data_type.simpleString())


def scan_sheet(workbooks: DataFrame, table: str) -> DataFrame:
    """Rows of one named sheet of every workbook, typed as the ``table`` it feeds.

    Output: ``file_name``, ``row_number`` (1-based sheet row; the header is row 1) and the
    table's columns.  Headers are matched after normalization; a missing sheet or header
    fails the job.  Missing-value texts and absent cells are null.
    """
    sheet, headers, schema = SHEETS[table]
    decode, out_schema = _sheet_decoder(sheet, headers, schema)
    return spread_files(workbooks.select("file_name", "content")).mapInArrow(decode, out_schema)


def _all_sheets_schema() -> T.StructType:
    fields: dict[str, T.StructField] = {}
    for table in ("members", "fees", "payments"):
        for f in SHEETS[table][2].fields:
            fields.setdefault(f.name, f)
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("table", T.StringType()),
            T.StructField("row_number", T.IntegerType()),
            *fields.values(),
        ]
    )


def scan_all_sheets(workbooks: DataFrame) -> DataFrame:
    """The member, fee and payment sheets of every workbook in one pass over the files.

    Each file is opened once (its shared strings parsed once); rows carry ``table`` and the
    union of the three tables' columns (the same name has the same type in each).  Select
    one table with :func:`sheet_rows`.
    """
    schema = _all_sheets_schema()
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    plans = []
    for table in ("members", "fees", "payments"):
        sheet, headers, table_schema = SHEETS[table]
        plans.append((table, sheet, list(headers), [f.name for f in table_schema.fields], [_converter(f) for f in table_schema.fields]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
                book = xlsx.Workbook(content)
                for table, sheet, wanted, names, converters in plans:
                    if sheet not in book.sheet_names():
                        raise ValueError(f"{file_name}: sheet {sheet!r} is missing")
                    rows = book.rows(sheet)
                    first = next(rows, None)
                    position: dict[str, int] = {}
                    for col, value in (first[1] if first else {}).items():
                        position.setdefault(capitalize_name(str(value)), col)
                    missing = [h for h in wanted if h not in position]
                    if missing:
                        raise ValueError(f"{file_name}: sheet {sheet!r} lacks headers {missing}")
                    cols = [position[h] for h in wanted]
                    out: dict[str, list] = {f.name: [] for f in schema.fields}
                    for row_number, cells in rows:
                        out["file_name"].append(file_name)
                        out["table"].append(table)
                        out["row_number"].append(row_number)
                        values = dict(zip(names, (conv(cells.get(c)) for c, conv in zip(cols, converters))))
                        for f in schema.fields[3:]:
                            out[f.name].append(values.get(f.name))
                        if len(out["file_name"]) >= 10_000:
                            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                            out = {k: [] for k in out}
                    if out["file_name"]:
                        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return spread_files(workbooks.select("file_name", "content")).mapInArrow(decode, schema)


def sheet_rows(all_sheets: DataFrame, table: str) -> DataFrame:
    """One table's rows of :func:`scan_all_sheets`: ``file_name``, ``row_number`` and its columns."""
    names = [f.name for f in SHEETS[table][2].fields]
    return all_sheets.where(F.col("table") == table).select("file_name", "row_number", *names)


INVENTORY = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("header_cells", T.ArrayType(T.StructType([T.StructField("position", T.IntegerType()), T.StructField("text", T.StringType())]))),
    ]
)


def _header_cells(cells: dict) -> list[dict]:
    """Column position (from 1) and text of each header cell; columns without one are left out."""
    texts = {True: "TRUE", False: "FALSE"}
    return [
        {"position": i + 1, "text": texts[v] if isinstance(v, bool) else str(v)} for i, v in sorted(cells.items()) if v is not None
    ]


def _inventory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = pa.schema(
        [
            pa.field("file_name", pa.string()),
            pa.field("sheet_name", pa.string()),
            pa.field("position", pa.int32()),
            pa.field("data_rows", pa.int64()),
            pa.field("header_cells", pa.list_(pa.struct([("position", pa.int32()), ("text", pa.string())]))),
        ]
    )
    for batch in batches:
        out: dict[str, list] = {f.name: [] for f in arrow_schema}
        for file_name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
            book = xlsx.Workbook(content)
            for pos, name in enumerate(book.sheet_names(), start=1):
                header: list = []
                n = 0
                for _, cells in book.rows(name):
                    if n == 0:
                        header = _header_cells(cells)
                    n += 1
                out["file_name"].append(file_name)
                out["sheet_name"].append(name)
                out["position"].append(pos)
                out["data_rows"].append(max(n - 1, 0))
                out["header_cells"].append(header)
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


def _scan_headers(workbooks: DataFrame) -> DataFrame:
    return spread_files(workbooks.select("file_name", "content")).mapInArrow(_inventory, INVENTORY)


def sheet_inventory(workbooks: DataFrame) -> DataFrame:
    """One row per sheet of every file: position, data rows after the first, header texts."""
    return _scan_headers(workbooks).select(
        "file_name", "sheet_name", "position", "data_rows", F.col("header_cells.text").alias("headers")
    )


def header_cells(workbooks: DataFrame) -> DataFrame:
    """One row per header cell of every sheet, with its column and its normalized form."""
    return _scan_headers(workbooks).select("file_name", "sheet_name", F.inline("header_cells")).select(
        "file_name",
        "sheet_name",
        F.col("position").alias("column_position"),
        F.col("text").alias("raw_header"),
        clean_text(F.col("text")).alias("header"),
    )
