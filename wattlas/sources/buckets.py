"""Range-bucketed commune tables, with file pruning for incremental loads.

A bucket is one file covering a range of commune codes. Buckets have a fixed size and grow in
number with the table, so lookup cost scales with the incoming data rather than the table. Range
partitioning also colocates each department, so a load for one region reads only that region's
buckets, regardless of its size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlas.sources.storage import ensure_checkpoint_dir, glob_paths

# About 30 MB of features. Like Spark's own file listing, the index has one small row per file.
ROWS_PER_BUCKET = 1_000_000
INDEX_SCHEMA = "file_name string, first_code string, last_code string"


def write_buckets(rows: DataFrame, folder: str) -> None:
    """Write rows to sorted buckets with a min/max index on ``commune_code``.

    Assumes few rows per commune. The output is readable as plain Parquet and is overwritten on
    each write, so retries are idempotent.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # Checkpoint so that the count and the range-bound sampling do not each recompute the input.
    rows = rows.checkpoint()
    n_buckets = max(math.ceil(rows.count() / ROWS_PER_BUCKET), 1)
    bucketed_df = rows.repartitionByRange(n_buckets, "commune_code")
    bucketed_df.sortWithinPartitions("commune_code").write.mode("overwrite").parquet(
        folder
    )
    if n_buckets > 1:
        (
            spark.read.schema(rows.schema)
            .parquet(folder)
            .groupBy("_metadata.file_name")
            .agg(F.min("commune_code"), F.max("commune_code"))
            .toDF("file_name", "first_code", "last_code")
            .write.parquet(f"{folder}/_index/ranges")
        )


def prune_bucket_files(folder: str, keys_df: DataFrame) -> list[str]:
    """List the bucket files covering a commune in ``keys_df``, or the folder if it has no index."""
    spark = keys_df.sparkSession
    if not glob_paths(spark, f"{folder}/_index/ranges/_SUCCESS"):
        return [folder]
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/_index/ranges")
        .dropna()
        .toArrow()
    )
    file_names, min_codes, max_codes = (column.to_numpy() for column in index.columns)

    def find_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(file_names), bool)
        for batch in batches:
            codes = batch["commune_code"].sort().to_numpy(zero_copy_only=False)
            has_match |= np.searchsorted(codes, min_codes) < np.searchsorted(
                codes, max_codes, "right"
            )
        yield pa.record_batch(
            {"file_name": pa.array(file_names[has_match], pa.string())}
        )

    matched_df = (
        keys_df.select("commune_code")
        .dropna()
        .mapInArrow(find_buckets, "file_name string")
    )
    return sorted(f"{folder}/{name}" for (name,) in matched_df.distinct().collect())


def read_buckets(
    folders: list[str], schema: StructType, keys_df: DataFrame
) -> DataFrame:
    """Read the buckets in ``folders`` that may contain rows for the communes in ``keys_df``."""
    files = [path for folder in folders for path in prune_bucket_files(folder, keys_df)]
    return keys_df.sparkSession.read.schema(schema).parquet(*files)
