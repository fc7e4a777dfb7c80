"""Streaming jobs on the revision feed: commune summary, band alerts and activity metrics.

By default a stream processes the available data and stops; with ``interval``, such as
``"5 minutes"``, it keeps running. When restarted on the same store, it resumes from its checkpoint.

Revisions can arrive weeks late or be duplicated, and each must be counted exactly once. The streams
therefore use no watermarks or executor state. Processed revisions are kept on shared storage,
partitioned by publication week, and a batch reads and writes only the partitions for its own weeks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlas.functions.skew import salted_join
from wattlas.operators.bands import (
    METRIC_BAND_COUNTS,
    assign_band,
    aggregate_commune_totals,
    extract_features,
    compute_quantile_cuts,
    summarise_communes,
    summarise_totals,
)
from wattlas.plans.stored_tables import (
    KEY,
    REVISION_COLUMNS,
    deduplicate_export,
    filter_to_loaded_communes,
)
from wattlas.schema import FIELDS, REVISION_SCHEMA, is_complete
from wattlas.sources.buckets import read_buckets, write_buckets
from wattlas.sources.storage import (
    ensure_checkpoint_dir,
    list_committed_versions,
    glob_paths,
    new_work_dir,
)

# Caps the micro-batch size when processing a backlog, which also limits the work lost on failure.
MAX_BATCH_BYTES = 64 * 1024**3

# The export is stored as the batch preceding the stream's first micro-batch.
BASE_BATCH = -1
SNAPSHOT_EVERY = 100
LATE_AFTER_HOURS = 24

# Weeks are numbered from the first Monday of 1970 in UTC. Null timestamps map to a sentinel value.
FIRST_MONDAY_SECONDS = 4 * 24 * 3600
WEEK_SECONDS = 7 * 24 * 3600
NO_WEEK = -(2**31)


def list_folders_since_snapshot(log_dir: str, batch_id: int) -> list[str]:
    """List a changelog's directories as of ``batch_id``: the latest snapshot and later deltas."""
    snapshot_id = batch_id - (batch_id - BASE_BATCH) % SNAPSHOT_EVERY
    return [f"{log_dir}/batch={number}" for number in range(snapshot_id, batch_id + 1)]


def start_commune_summary(
    export: DataFrame, feed_path: str, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the commune summary as revisions upsert and delete the export's rows.

    Each batch appends a ``batch=N`` partition to two changelogs. ``years`` holds the features per
    commune and year, so that a commune can fall back to an earlier year. ``summary`` holds a new
    row for each affected commune, or a tombstone if it was deleted. Write volume is therefore
    proportional to batch size. ``years`` is bucketed by commune, so a batch reads only the affected
    buckets, and a small batch only some of their pages. Every hundredth batch writes a snapshot,
    which limits how much of each changelog has to be read.
    """
    spark = export.sparkSession
    years_dir = f"{store_dir}/years"
    summary_dir = f"{store_dir}/summary"
    order_cols = ["published_at", "revision_id"]
    newest_first = Window.partitionBy(*KEY).orderBy(
        *[F.desc(name) for name in order_cols]
    )

    base_df = extract_features(
        deduplicate_export(export).dropna(subset=FIELDS), carry=order_cols
    )
    years_reader = spark.read.schema(base_df.schema)
    if not list_committed_versions(spark, summary_dir, "batch"):
        write_buckets(base_df, f"{years_dir}/batch={BASE_BATCH}")
        totals_df = aggregate_commune_totals(
            years_reader.parquet(f"{years_dir}/batch={BASE_BATCH}")
        )
        summary_df = summarise_totals(totals_df)
        summary_df.write.mode("overwrite").parquet(f"{summary_dir}/batch={BASE_BATCH}")

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        # Withdrawn, incomplete or zero-site revisions are logged as tombstones with null features.
        revisions_df = batch_df.dropna(subset=KEY)
        is_tombstone = F.col("withdrawn") | ~is_complete() | (F.col("res_sites") == 0)
        versions_df = extract_features(
            revisions_df.filter(~is_tombstone), carry=order_cols
        ).unionByName(
            revisions_df.filter(is_tombstone).select(*KEY, *order_cols),
            allowMissingColumns=True,
        )
        if (batch_id - BASE_BATCH) % SNAPSHOT_EVERY == 0:
            previous_df = years_reader.parquet(
                *list_folders_since_snapshot(years_dir, batch_id - 1)
            )
            versions_df = versions_df.unionByName(previous_df)
        ranked_df = versions_df.withColumn("rank", F.row_number().over(newest_first))
        latest_df = ranked_df.filter(F.col("rank") == 1).drop("rank")
        write_buckets(latest_df, f"{years_dir}/batch={batch_id}")

        written_df = years_reader.parquet(f"{years_dir}/batch={batch_id}")
        affected_communes_df = written_df.select("commune_code").distinct()
        stored_df = read_buckets(
            list_folders_since_snapshot(years_dir, batch_id), base_df.schema, written_df
        )
        current_df = (
            filter_to_loaded_communes(stored_df, affected_communes_df)
            .join(affected_communes_df, "commune_code", "left_semi")
            .withColumn("rank", F.row_number().over(newest_first))
            .filter((F.col("rank") == 1) & F.col("conso").isNotNull())
        )
        (
            affected_communes_df.join(
                summarise_totals(aggregate_commune_totals(current_df)),
                "commune_code",
                "left",
            )
            .write.mode("overwrite")
            .parquet(f"{summary_dir}/batch={batch_id}")
        )

    return (
        spark.readStream.schema(REVISION_SCHEMA)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(feed_path)
        .writeStream.foreachBatch(update_summary)
        .option("checkpointLocation", f"{store_dir}/checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def read_commune_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the streamed summary as of the last committed batch, excluding deleted communes."""
    summary_dir = f"{store_dir}/summary"
    last_batch_id = list_committed_versions(spark, summary_dir, "batch")[-1]
    newest_first = Window.partitionBy("commune_code").orderBy(F.desc("batch"))
    return (
        spark.read.option("basePath", summary_dir)
        .parquet(*list_folders_since_snapshot(summary_dir, last_batch_id))
        .withColumn("rank", F.row_number().over(newest_first))
        .filter((F.col("rank") == 1) & F.col("n_rows").isNotNull())
        .drop("rank", "batch")
    )


def record_new_revisions(
    batch_df: DataFrame, batch_id: int, seen_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Store a batch's new revisions; return them and those already seen for the same weeks.

    All deliveries of a revision have the same ``published_at``, however late they arrive. They
    therefore share a ``week``, and deduplication only has to scan that partition. Retries are
    idempotent: a replayed batch ignores and overwrites its previous output.
    """
    spark = batch_df.sparkSession
    ensure_checkpoint_dir(spark)
    week = F.floor(
        (F.unix_seconds("published_at") - FIRST_MONDAY_SECONDS) / WEEK_SECONDS
    )
    incoming_df = (
        batch_df.withColumn("week", F.coalesce(week, F.lit(NO_WEEK)))
        .distinct()
        .checkpoint()
    )

    week_partitions = {
        f"week={week}" for (week,) in incoming_df.select("week").distinct().collect()
    }
    paths = [
        p
        for p in glob_paths(spark, f"{seen_dir}/*")
        if p.rpartition("/")[2] in week_partitions
    ]
    seen_df = incoming_df.limit(0)
    if paths:
        stored_df = (
            spark.read.schema(incoming_df.schema)
            .option("basePath", seen_dir)
            .parquet(*paths)
        )
        seen_df = stored_df.filter(F.col("batch") < batch_id)

    new_df = incoming_df.join(seen_df, "revision_id", "left_anti").checkpoint()
    (
        new_df.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", "week")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week", "batch")
        .parquet(seen_dir)
    )
    return new_df, seen_df


def start_band_alerts(
    export: DataFrame, feed_path: str, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append to ``alerts`` each revision whose consumption is outside its commune's stored band.

    The quantile cuts and commune baselines are computed from the export on the first run and never
    refreshed. The baselines are bucketed by commune, so a batch reads only the affected buckets.
    """
    spark = export.sparkSession
    cuts_dir = f"{store_dir}/cuts"
    communes_dir = f"{store_dir}/communes"
    if not glob_paths(spark, f"{cuts_dir}/_SUCCESS"):
        summary_df = summarise_communes(export.dropna(subset=FIELDS)).select(
            "commune_code", "conso"
        )
        write_buckets(summary_df, communes_dir)
        quartiles_df = compute_quantile_cuts(
            spark.read.parquet(communes_dir), {"conso": METRIC_BAND_COUNTS["conso"]}
        )
        quartiles_df.write.mode("overwrite").parquet(cuts_dir)

    cuts_row = spark.read.parquet(cuts_dir).first()
    cuts = cuts_row.cuts if cuts_row else []
    communes_schema = spark.read.parquet(communes_dir).schema

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_df, _ = record_new_revisions(batch_df, batch_id, f"{store_dir}/seen")
        communes_df = filter_to_loaded_communes(
            read_buckets([communes_dir], communes_schema, new_df), new_df
        )
        bands_df = communes_df.select(
            "commune_code", assign_band(F.col("conso"), cuts).alias("stored_ord")
        )
        (
            salted_join(new_df, bands_df, ["commune_code"], ["revision_id"], "left")
            .select("revision_id", *KEY, "published_at", "res_avg_mwh", "stored_ord")
            .withColumn("new_ord", assign_band(F.col("res_avg_mwh"), cuts))
            .filter(~F.equal_null("stored_ord", "new_ord"))
            .write.mode("overwrite")
            .parquet(f"{store_dir}/alerts/batch={batch_id}")
        )

    return (
        spark.readStream.schema(REVISION_SCHEMA)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(feed_path)
        .dropna(subset=["commune_code", "res_sites", "res_avg_mwh"])
        .filter(~F.col("withdrawn") & (F.col("res_sites") != 0))
        .select("revision_id", *KEY, "published_at", "res_avg_mwh")
        .writeStream.foreachBatch(append_alerts)
        .option("checkpointLocation", f"{store_dir}/checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def start_revision_activity(
    spark: SparkSession, feed_path: str, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count revisions per publication week and department; see ``read_revision_activity``.

    Each batch writes only the increments for its own weeks to ``weekly``. A commune is counted only
    on its first occurrence in a week and department, so the distinct counts are additive as well.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("published_at")
    # Wrapping the join key in a struct makes it null-safe when the department is null.
    join_key = F.struct("week", "department", "commune_code").alias("sighting")

    def write_activity_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_df, seen_df = record_new_revisions(batch_df, batch_id, f"{store_dir}/seen")
        batch_keys_df, seen_keys_df = (
            df.select(join_key).distinct() for df in (new_df, seen_df)
        )
        new_keys_df = batch_keys_df.join(seen_keys_df, "sighting", "left_anti")
        (
            new_df.drop("commune_code")
            .unionByName(new_keys_df.select("sighting.*"), allowMissingColumns=True)
            .groupBy("week", "department")
            .agg(
                F.count("revision_id").alias("revisions"),
                F.count_if("withdrawn").alias("withdrawals"),
                F.count_if(delay_micros > LATE_AFTER_HOURS * 3600 * 10**6).alias(
                    "late_revisions"
                ),
                F.count("commune_code").alias("communes"),
                F.max("received_at").alias("last_received_at"),
            )
            .write.mode("overwrite")
            .parquet(f"{store_dir}/weekly/batch={batch_id}")
        )

    return (
        spark.readStream.schema(REVISION_SCHEMA)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(feed_path)
        .select(*REVISION_COLUMNS, "received_at", "department", "commune_code")
        .writeStream.foreachBatch(write_activity_counts)
        .option("checkpointLocation", f"{store_dir}/checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def read_revision_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Aggregate the activity counts of all batches so far by week and department."""
    week = F.nullif("week", F.lit(NO_WEEK))
    week_start = F.timestamp_seconds(FIRST_MONDAY_SECONDS + week * WEEK_SECONDS)
    count_cols = ["revisions", "withdrawals", "late_revisions", "communes"]
    return (
        spark.read.parquet(f"{store_dir}/weekly")
        .groupBy(week_start.alias("week_start"), "department")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.max("last_received_at").alias("last_received_at"),
        )
    )


def stream_commune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions into the summary of the export, and return the final summary."""
    export = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    # A glob lets the stream read the table whether it is a directory or a single file.
    feed_path = f"{data_dir}/{{commune_revisions}}.parquet"
    store_dir = new_work_dir(spark, "stream-summary")
    start_commune_summary(export, feed_path, store_dir).awaitTermination()
    return read_commune_summary(spark, store_dir)


def stream_band_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions, and return those that would move their commune to another band."""
    export = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    feed_path = f"{data_dir}/{{commune_revisions}}.parquet"
    store_dir = new_work_dir(spark, "stream-alerts")
    start_band_alerts(export, feed_path, store_dir).awaitTermination()
    return spark.read.parquet(f"{store_dir}/alerts").drop("batch")


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions, and return their volume, withdrawals and late arrivals per week."""
    feed_path = f"{data_dir}/{{commune_revisions}}.parquet"
    store_dir = new_work_dir(spark, "stream-activity")
    start_revision_activity(spark, feed_path, store_dir).awaitTermination()
    return read_revision_activity(spark, store_dir)
