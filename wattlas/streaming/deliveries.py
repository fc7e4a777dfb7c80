"""Streaming jobs that clean export files and update the sector standings as files arrive.

The input is a directory of text files or a Parquet table of lines. By default, a stream processes
the available data and stops; with a trigger ``interval``, such as ``"5 minutes"``, it keeps running.
Restarting with the same output directory resumes from the checkpoint. Writes are idempotent: a
retried batch overwrites the same ``batch=N`` directories, so nothing is lost or counted twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlas.operators.sectors import compute_sector_standings, with_dominant_sector
from wattlas.schema import (
    EXPORT_SCHEMA,
    FIELDS,
    GEO_COLUMNS,
    LINE_SCHEMA,
    PREPARED_SCHEMA,
)
from wattlas.sources.delimited import (
    CSV_OPTIONS,
    parse_lines,
    with_line_position,
    quarantine_rejected_lines,
    materialize_with_line_numbers,
)
from wattlas.sources.storage import list_committed_versions, new_work_dir

# Caps the micro-batch size for a backlog, which also limits reprocessing after a failure.
MAX_BATCH_BYTES = 64 * 1024**3

LEDGER_METRICS = [
    "data_lines",
    "rejected_lines",
    "incomplete_rows",
    "written_rows",
    "written_res_mwh",
]


def start_preparation(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    interval: str | None = None,
    input_format: str = "text",
) -> StreamingQuery:
    """Stream export lines to ``clean`` or ``rejected``, writing per-file metrics to ``ledger``."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    is_parquet = input_format == "parquet"
    if is_parquet:
        source_df = reader.schema(LINE_SCHEMA).parquet(export_path)
        stream_df = source_df.select(
            F.struct("file_name", "line_no").alias("place"), "line_text"
        )
    else:
        stream_df = reader.text(export_path, recursiveFileLookup=True).select(
            "value", "_metadata"
        )

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df if is_parquet else with_line_position(batch_df, export_path)
        # Parse headers too, so that a header-only file still gets a ledger entry.
        parsed_df = materialize_with_line_numbers(
            parse_lines(lines_df, EXPORT_SCHEMA).drop(*GEO_COLUMNS)
        )
        is_data = F.col("line_no") > 1
        is_rejected = F.col("rejection").isNotNull()
        quarantine_dir = f"{output_dir}/rejected/batch={batch_id}"
        valid_df = quarantine_rejected_lines(
            parsed_df.filter(is_data), quarantine_dir, mode="overwrite"
        )
        clean_df = valid_df.dropna(subset=FIELDS)
        (
            clean_df.select(*FIELDS)
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(f"{output_dir}/clean/batch={batch_id}")
        )

        input_metrics_df = parsed_df.groupBy("file_name").agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & is_rejected).alias("rejected_lines"),
        )
        output_metrics_df = clean_df.groupBy("file_name").agg(
            F.count("*").alias("written_rows"),
            F.sum("res_total_mwh").alias("written_res_mwh"),
        )
        incomplete_rows = (
            F.col("data_lines") - F.col("rejected_lines") - F.col("written_rows")
        )
        (
            input_metrics_df.join(output_metrics_df, "file_name", "left")
            .fillna(0)
            .withColumn("incomplete_rows", incomplete_rows)
            .select("file_name", *LEDGER_METRICS)
            .write.mode("overwrite")
            .parquet(f"{output_dir}/ledger/batch={batch_id}")
        )

    return (
        stream_df.writeStream.foreachBatch(clean_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def start_sector_standings(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    interval: str | None = None,
    input_format: str = "text",
) -> StreamingQuery:
    """Aggregate incoming prepared lines into ``standings``, appending invalid ones to ``rejected``.

    Each batch adds its counts, six per department, to the previous batch's standings. The highest
    ``batch=N`` is therefore the current snapshot, and late data is always counted.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    is_parquet = input_format == "parquet"
    if is_parquet:
        source_df = reader.schema(LINE_SCHEMA).parquet(input_path)
        stream_df = source_df.select(
            F.struct("file_name", "line_no").alias("place"), "line_text"
        )
    else:
        stream_df = reader.text(input_path, recursiveFileLookup=True).select(
            "value", "_metadata"
        )

    def update_standings(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df if is_parquet else with_line_position(batch_df, input_path)
        labelled_df = with_dominant_sector(parse_lines(lines_df, PREPARED_SCHEMA))
        labelled_df = materialize_with_line_numbers(
            labelled_df.select("place", "rejection", "department", "sector_ord")
        )
        quarantine_dir = f"{output_dir}/rejected/batch={batch_id}"
        valid_df = quarantine_rejected_lines(
            labelled_df, quarantine_dir, mode="overwrite"
        )

        counts_df = valid_df.select("department", "sector_ord", F.lit(1).alias("n"))
        if batch_id > 0:
            previous_df = spark.read.parquet(
                f"{output_dir}/standings/batch={batch_id - 1}"
            )
            counts_df = counts_df.union(
                previous_df.select("department", F.posexplode("counts"))
            )

        rank_window = Window.partitionBy("sector").orderBy(F.desc("n"), "department")
        (
            compute_sector_standings(counts_df, ["department"], weight="n")
            .withColumn("is_leader", F.row_number().over(rank_window) == 1)
            .write.mode("overwrite")
            .parquet(f"{output_dir}/standings/batch={batch_id}")
        )

    return (
        stream_df.writeStream.foreachBatch(update_standings)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def stream_prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export as a stream and return per-file reconciliation metrics."""
    output_dir = new_work_dir(spark, "stream-preparation")
    # Use a glob so that the table can be streamed whether it is a directory or a single file.
    export_path = f"{data_dir}/{{export_lines}}.parquet"
    start_preparation(
        spark, export_path, output_dir, input_format="parquet"
    ).awaitTermination()
    ledger_df = spark.read.parquet(f"{output_dir}/ledger")
    return ledger_df.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in LEDGER_METRICS]
    )


def stream_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prepared lines and return each department's top sector, flagging the leaders."""
    output_dir = new_work_dir(spark, "stream-standings")
    input_path = f"{data_dir}/{{prepared_lines}}.parquet"
    start_sector_standings(
        spark, input_path, output_dir, input_format="parquet"
    ).awaitTermination()
    latest_batch_id = list_committed_versions(
        spark, f"{output_dir}/standings", "batch"
    )[-1]
    standings_df = spark.read.parquet(f"{output_dir}/standings/batch={latest_batch_id}")
    return standings_df.select("department", "n_rows", "sector", "n", "is_leader")
