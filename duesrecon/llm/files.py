"""Binary files that tasks write to a shared folder.

A file appears under its name only when it is complete: it is written under a name of its own and
then moved.  A task that is repeated, after a lost executor or by speculative execution, replaces its
file with an equal one.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def write_file(path: str, parts: list[bytes]) -> None:
    """Write ``parts`` one after the other to ``path``, a URI or an absolute local path."""
    system, name = fs.FileSystem.from_uri(path)
    folder = name.rpartition("/")[0]
    system.create_dir(folder, recursive=True)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    system.move(draft, name)


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``(path, content)`` of the files in ``folder`` whose names end in ``suffix``, one row each."""
    return spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder).select("path", "content")
