"""Salted lookup join that keeps partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if no downstream operator relies on the join's
partitioning, and only in some sessions. Salting works in every plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_LOOKUP_ROWS = 200_000
MIN_ROWS_PER_SALT = 100


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_columns: list[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting hot keys to mitigate skew.

    A key is hot if it would fill more than half of an average partition, so there are at most twice
    as many hot keys as partitions. Its rows are salted by hashing ``salt_columns``, which should
    vary within a key, and its lookup rows are replicated for every salt. Salts are deterministic,
    so a retried task partitions its rows the same way. Key frequencies are counted first, so
    ``rows`` should be a scan or a checkpoint.

    If ``lookup_df`` is narrow and its row count is known, pass it as ``lookup_rows`` so that a
    small lookup is broadcast instead. ``how`` must be ``inner`` or one of the left join types.
    """
    if lookup_rows is not None and lookup_rows <= MAX_BROADCAST_LOOKUP_ROWS:
        return rows.join(F.broadcast(lookup_df), join_keys, how)

    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(rows.count() / (2 * n_partitions), MIN_ROWS_PER_SALT)
    # Cast the join keys, since equal values only hash the same when their data types match.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(dtype) for key, dtype in rows.select(*join_keys).dtypes]
    )
    hot_keys = (
        rows.groupBy(key_hash.alias("hot_hash"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
        .toArrow()
    )
    if not hot_keys.num_rows:
        return rows.join(lookup_df, join_keys, how)

    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df, salted_lookup_df = (
        df.join(hot_keys_df, key_hash == F.col("hot_hash"), "left")
        .withColumn("key_salt", salt)
        .drop("hot_hash", "n_salts")
        for df, salt in [
            (rows, F.pmod(F.xxhash64(*salt_columns), n_salts)),
            (lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        ]
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "key_salt"], how).drop(
        "key_salt"
    )
