"""Files that tasks write themselves into a folder which all executors share.

Every attempt at a task writes under a name of its own, and the name reaches
the list of files only through the rows that Spark keeps. What a lost or
repeated attempt leaves behind is therefore never read.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file in ``folder``, a path or URI that pyarrow can open, and its full name."""
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(name)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return name, store.open_output_stream(path, compression=None)


def open_stream(name: str) -> BinaryIO:
    store, path = fs.FileSystem.from_uri(name)
    return store.open_input_stream(path, compression=None)


def open_random(name: str) -> BinaryIO:
    store, path = fs.FileSystem.from_uri(name)
    return store.open_input_file(path)


def save_list(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the files, keep their list in ``folder`` and read it back."""
    files.write.mode("errorifexists").parquet(f"{folder}/files")
    return files.sparkSession.read.parquet(f"{folder}/files")


def one_per_task(files: DataFrame) -> DataFrame:
    """The rows of a list of files, dealt out so that each is read by a task of its own."""
    return files.repartition(max(1, files.count()))
