"""Folders of whole files: read them as rows, and write rows as files that people can open.

Tasks write the files themselves, so no file passes through the driver.  A file appears under its name only
once it is complete: it is written under a hidden name and then moved.  A repeated task replaces its
file with an equal one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesrecon.sources.sinks import write_dataset


def read_folder(spark: SparkSession, folder: str, suffix: str = ".xlsx") -> DataFrame:
    """``(file_name, content)`` of every file below ``folder``, at any depth, whose name ends in ``suffix``.

    ``file_name`` is the path below the folder.  Files whose name begins with a dot or an underscore, and the
    lock files (``~$...``) that spreadsheet programs leave beside an open workbook, are not read.
    """
    root = urlparse(folder).path.rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{suffix}").load(folder)
    name = F.substring("path", F.instr("path", F.lit(root)) + len(root), F.length("path"))
    return files.select(name.alias("file_name"), "content").where(~F.col("file_name").rlike(r"(^|/)~\$[^/]*$"))


def write_file(path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, a URI or an absolute local path, which shows the file only when complete."""
    system, name = fs.FileSystem.from_uri(path)
    folder = name.rpartition("/")[0]
    system.create_dir(folder, recursive=True)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(content)
    system.move(draft, name)


def _check_names(files: DataFrame) -> None:
    """Names must stay below the folder and differ from each other."""
    name = F.col("file_name")
    bad = files.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).where(name.isNull() | (F.col("n") > 1) | name.rlike(r"(^|/)\.{0,2}(/|$)"))
    examples = [r.file_name for r in bad.select("file_name").limit(5).collect()]
    if examples:
        raise ValueError(f"file names that repeat or do not name a file below the folder, e.g. {examples}")


def write_folder(files: DataFrame, folder: str) -> str:
    """Write each row of ``files`` (file_name, content) as a file below ``folder``/files and return that folder.

    Everything that an older run left in ``folder`` is replaced; the list of files is kept there as a table.
    """
    _check_names(files)
    write_dataset(files.select("file_name"), folder)
    target = f"{folder}/files"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                write_file(f"{target}/{name.as_py()}", content.as_py() or b"")
            yield batch.select([0])

    files.select("file_name", "content").mapInArrow(run, "file_name string").write.format("noop").mode("overwrite").save()
    return target
