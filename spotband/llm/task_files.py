"""Binary file I/O for tasks on shared storage (a mounted filesystem, HDFS or an object store).

Each task attempt writes to a unique file name and returns that name in its result. Spark keeps the
result of exactly one attempt, so readers that use the returned names never see output from failed,
retried or speculative attempts, and no files have to be renamed or deleted.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from spotband.sources import files


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return the URI that tasks use to access it."""
    files.make_folder(spark, folder)
    return files.resolve_uri(spark, folder)


def unique_attempt_name() -> str:
    """Return a unique file name stem that includes the current task's partition ID."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing raw bytes, with no compression regardless of its extension."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a seekable file, using a memory map for local paths and range reads otherwise."""
    file_system, path = _resolve_filesystem(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
