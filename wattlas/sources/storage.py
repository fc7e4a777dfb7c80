"""Shared storage utilities for checkpoints, work directories and table versions.

All intermediate data is written under ``spark.checkpoint.dir`` so that it survives executor loss.
Stored tables are never modified in place. Each change is written to a new numbered directory,
which is considered committed only once Spark has written its ``_SUCCESS`` marker.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the directory for ``DataFrame.checkpoint()`` if it is unset, and return it.

    Only a local session may fall back to a temporary directory: on a cluster, each node would
    see a different one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wattlas-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique directory path on shared storage for the outputs of one job run."""
    return f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory, which must not exist, and return its qualified URI for use in tasks."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path):
        raise FileExistsError(f"The folder {folder} exists already.")
    if not fs.mkdirs(path):
        raise OSError(f"The folder {folder} cannot be created.")
    return fs.makeQualified(path).toUri().toASCIIString()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    """Expand a glob with the Hadoop API, which supports every file system that Spark can read."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return (
        glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob_path)
        or []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the fully qualified paths that match a glob."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def folder_depth(spark: SparkSession, pattern: str) -> int:
    """Return the depth of the base directory containing all files matched by a path or glob."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    path = fs.makeQualified(path)
    while path.depth() > 0 and not fs.isDirectory(path):
        path = path.getParent()
    return path.depth()


def list_committed_versions(
    spark: SparkSession, table_dir: str, partition_col: str = "version"
) -> list[int]:
    """Return every N for which ``table_dir/partition_col=N`` is committed, in ascending order."""
    if not spark._jsc.hadoopConfiguration().getBoolean(SUCCESS_MARKER_CONF_KEY, True):
        raise ValueError(
            f"Stored tables need _SUCCESS markers; leave {SUCCESS_MARKER_CONF_KEY} on."
        )
    markers = glob_paths(spark, f"{table_dir}/{partition_col}=*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix(f"{partition_col}="))
        for marker in markers
    )


def check_safe_to_overwrite(
    spark: SparkSession, input_path: str, output_dirs: list[str]
) -> None:
    """Raise if an output directory contains the input or anything but previous Spark output.

    This prevents a mistyped path from replacing unrelated data.
    """
    for output_dir in output_dirs:
        escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", output_dir)
        for status in _glob(spark, escaped_dir):
            output_path = status.getPath().toString()
            if any(
                f"{path}/".startswith(f"{output_path}/")
                for path in glob_paths(spark, input_path)
            ):
                raise ValueError(
                    f"The output {output_dir} would replace the input {input_path}."
                )
            spark_files = _glob(
                spark, f"{escaped_dir}/{{part-*,_SUCCESS,_temporary,.*.crc}}"
            )
            if status.isFile() or len(_glob(spark, f"{escaped_dir}/*")) > len(
                spark_files
            ):
                raise ValueError(
                    f"The output {output_dir} would replace files that no job wrote."
                )


@contextmanager
def published_together(
    spark: SparkSession, input_path: str, output_dirs: list[str]
) -> Iterator[list[str]]:
    """Yield a staging directory for each output, and publish them all if the job succeeds.

    Existing outputs are first moved to a sibling ``_replaced`` directory, where they are retained.
    Only then are the staged outputs moved into place, so readers never see an empty directory or
    a mix of two runs. If a move fails, the preceding moves are rolled back.
    """
    check_safe_to_overwrite(spark, input_path, output_dirs)
    run_id = uuid.uuid4().hex
    path_parts = [posixpath.split(output_dir.rstrip("/")) for output_dir in output_dirs]
    staging_dirs, backup_dirs = (
        [posixpath.join(parent, subdir, run_id, name) for parent, name in path_parts]
        for subdir in ("_staging", "_replaced")
    )
    yield staging_dirs

    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dirs[0]).getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [
        move
        for move in zip(output_dirs, backup_dirs)
        if fs.exists(hadoop_path(move[0]))
    ]
    moves += zip(staging_dirs, output_dirs)
    with ExitStack() as rollback:
        for source, target in moves:
            fs.mkdirs(hadoop_path(target).getParent())
            if not fs.rename(hadoop_path(source), hadoop_path(target)):
                raise OSError(f"Cannot move {source} to {target}.")
            rollback.callback(fs.rename, hadoop_path(target), hadoop_path(source))
        rollback.pop_all()
