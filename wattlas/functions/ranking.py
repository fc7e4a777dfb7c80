"""Exact order statistics and ranks for groups that are too large to sort in one task.

``F.percentile`` holds a whole group in memory, and a window partitioned by the group sends it to
one task. Both functions here target a few very large groups (e.g. one per metric), so they split
each group first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlas.sources.storage import ensure_checkpoint_dir

BINS = 1024
# Limits on the number of values sorted in one task and the number of narrow rows broadcast.
MAX_SORTED_VALUES = 1_000_000
MAX_BROADCAST_ROWS = 1_000_000


def values_at_positions(
    values: DataFrame, keys: list[str], positions: Column, with_moments: bool = False
) -> DataFrame:
    """Select the values at given positions in each group's ascending order, without a full sort.

    ``values`` must have non-null ``keys`` and a finite ``value``. It is read once per pass, usually
    twice, so it should be a scan or a checkpoint. ``positions`` is an array of 0-based positions
    and may reference ``n``, the group size. The result has one row per group: its keys, ``n``,
    ``min_value``, ``max_value`` and ``picked``, an array aligned with ``positions``.
    ``with_moments`` adds ``mean_value`` and the sample standard deviation, ``std_value``, in the
    same pass.

    A histogram locates the bin that contains each position. Oversized bins are subdivided, and
    only the final bins are sorted. Only counts are shuffled, and even a heavily repeated value
    occupies a single bin.
    """
    ensure_checkpoint_dir(values.sparkSession)
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    size = F.col("size")
    bin_aggs = [
        F.sum("count").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    contains_position = F.col("position").between(
        F.col("before"), F.col("before") + size - 1
    )

    # Log-scale binning needs no prior knowledge of the range and covers all doubles with at most
    # 1.5 million bins, which bounds the size of the window partitions below.
    log_bin = (F.signum(value) * F.log1p(F.abs(value)) * BINS).cast("int")
    binned_df = values.select(
        *keys, value, log_bin.alias("log_bin"), F.lit(1).alias("count")
    )
    bin_keys = [*keys, "log_bin"]
    group_window = Window.partitionBy(*keys)
    # Adding the within-bin and between-bin sums of squares avoids catastrophic cancellation.
    mean = F.col("mean_value")
    sum_sq = size * (F.col("bin_variance") + F.pow(F.col("bin_mean") - mean, 2))
    moment_columns = ["mean_value", "std_value"] if with_moments else []
    group_columns = [*keys, "n", "min_value", "max_value", *moment_columns]
    target_columns = [*group_columns, "log_bin", "slot", "position", "before"]
    targets_df = (
        binned_df.groupBy(*bin_keys)
        .agg(
            *bin_aggs,
            F.avg(value).alias("bin_mean"),
            F.var_pop(value).alias("bin_variance"),
        )
        .select(
            "*",
            F.sum(size).over(group_window).alias("n"),
            F.sum(size * F.col("bin_mean")).over(group_window).alias("total"),
            F.min(low).over(group_window).alias("min_value"),
            F.max(high).over(group_window).alias("max_value"),
            (F.sum(size).over(group_window.orderBy(low)) - size).alias("before"),
        )
        .withColumn("mean_value", F.col("total") / F.col("n"))
        .withColumn(
            "std_value",
            F.sqrt(F.try_divide(F.sum(sum_sq).over(group_window), F.col("n") - 1)),
        )
        .select("*", F.posexplode(positions).alias("slot", "position"))
        .filter(contains_position)
        .select(*target_columns, size, low, high)
    )

    target_window = Window.partitionBy(*keys, "slot").orderBy(low)
    is_sortable = False
    while not is_sortable:
        targets_df = targets_df.checkpoint()
        n_targets, max_bin_size = targets_df.agg(
            F.count("*"), F.max(F.when(low < high, size))
        ).first()
        if max_bin_size is None:
            break
        if n_targets <= MAX_BROADCAST_ROWS:
            candidates_df = binned_df.join(F.broadcast(targets_df), bin_keys)
        else:
            candidates_df = (
                binned_df.groupBy(*bin_keys, value).count().join(targets_df, bin_keys)
            )

        is_sortable = max_bin_size <= MAX_SORTED_VALUES
        sub_bin = (
            value
            if is_sortable
            else F.floor(F.try_divide(value - low, high - low) * BINS)
        )
        targets_df = (
            candidates_df.filter(value.between(low, high))
            .groupBy(*target_columns, sub_bin.alias("bin"))
            .agg(*bin_aggs)
            .withColumn(
                "before", F.col("before") + F.sum(size).over(target_window) - size
            )
            .filter(contains_position)
        )

    sorted_by_slot = F.sort_array(F.collect_list(F.struct("slot", "low")))
    return targets_df.groupBy(*group_columns).agg(sorted_by_slot["low"].alias("picked"))


def with_running_count(
    rows: DataFrame,
    keys: list[str],
    order: list[str | Column],
    weight: str | None = None,
) -> DataFrame:
    """Add ``n_before``, the number of preceding rows in the group, and ``n_total``, the group size.

    ``keys`` must not be null and ``order`` must be unique within a group. If ``weight`` names a
    column, it is used as each row's frequency weight.

    Range partitioning splits the sorted data into balanced partitions regardless of group size.
    Rows are counted within their partition, then offset by the group's count in earlier partitions.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    row_weight = F.lit(1) if weight is None else F.col(weight)

    # Range boundaries are sampled, so checkpoint to ensure both branches read the same partitions.
    partitioned_df = (
        rows.repartitionByRange(*keys, *order)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    group_window = Window.partitionBy(*keys)
    slice_size = F.col("slice_size")
    offsets_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(F.sum(row_weight).alias("slice_size"))
        .select(
            *keys,
            "slice",
            (F.sum(slice_size).over(group_window.orderBy("slice")) - slice_size).alias(
                "offset"
            ),
            F.sum(slice_size).over(group_window).alias("n_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Repartition by ID to get one task per range. Hash collisions would give some tasks several.
    n_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    return (
        partitioned_df.repartitionById(n_partitions, "slice")
        .withColumn("n_before", F.sum(row_weight).over(running_window) - row_weight)
        .join(offsets_df.repartitionById(n_partitions, "slice"), [*keys, "slice"])
        .withColumn("n_before", F.col("n_before") + F.col("offset"))
        .drop("slice", "offset")
    )
