"""Streaming file I/O for custom formats in Spark tasks, using PyArrow with Hadoop URIs."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified, unescaped Hadoop path to a PyArrow URI."""
    scheme, _, rest = hadoop_path.partition(":")
    if scheme.lower() not in SCHEMES:
        raise ValueError(
            f"Tasks cannot open {hadoop_path}; use one of {', '.join(SCHEMES)}."
        )
    # Azure's Blob and DFS endpoints expose the same containers.
    rest = re.sub(r"^(//[^/]+)\.blob\.(core\.)", r"\1.dfs.\2", rest)
    return f"{SCHEMES[scheme.lower()]}:{quote(rest, safe='/:@')}"


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder path, failing fast if tasks do not support its scheme."""
    if scheme := re.match(r"[A-Za-z][A-Za-z0-9+.-]*:(?=/)", folder):
        to_arrow_uri(scheme[0])
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
    to_arrow_uri(qualified)
    return qualified


def open_file(hadoop_path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(to_arrow_uri(hadoop_path))
    return fs.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. A retried task overwrites the output."""
    fs, path = FileSystem.from_uri(to_arrow_uri(folder))
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
