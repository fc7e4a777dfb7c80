"""The cleaning job and a resumable end-to-end pipeline from the raw export to both reports.

Each ``run_*`` job takes input and output paths and overwrites its outputs on a rerun. The wrappers
at the end of the module run the same jobs on a folder of tables and write to a new work folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.operators.bands import run_consumption_analysis
from wattlas.operators.sectors import run_sector_analysis
from wattlas.schema import FIELDS, PREPARED_SCHEMA
from wattlas.sources.delimited import CSV_OPTIONS, load_export
from wattlas.sources.storage import (
    list_committed_versions,
    new_work_dir,
    published_together,
)

STAGES = ["clean", "sector", "conso"]


def run_preparation(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    input_format: str = "text",
    same_header: bool = False,
) -> DataFrame:
    """Clean export files into the headerless ``clean`` folder and return the rows read back.

    Geometry is dropped during parsing, so it is never stored and rows without it are retained.
    Malformed lines are written to ``rejected``. With ``same_header``, mismatched file headers raise
    an error; use ``harmonisation.run_harmonisation`` to load such files by column name.
    """
    outputs = [f"{output_dir}/clean", f"{output_dir}/rejected"]
    with published_together(spark, export_path, outputs) as (clean_dir, quarantine_dir):
        raw = load_export(
            spark, export_path, quarantine_dir, input_format, same_header, FIELDS
        )
        raw.drop("file_name").dropna().write.options(**CSV_OPTIONS).csv(clean_dir)
    return (
        spark.read.schema(PREPARED_SCHEMA)
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/clean")
    )


def run_all(
    spark: SparkSession,
    export_path: str,
    output_root: str,
    fresh: bool = False,
    input_format: str = "text",
    same_header: bool = False,
) -> DataFrame:
    """Clean export files, run both analyses under ``output_root`` and return the final reports.

    Each run records its input fingerprint and completed stages in a folder under ``runs``. If the
    latest run was interrupted and the input is unchanged, that run is resumed unless ``fresh`` is
    set. Otherwise all stages run and overwrite the earlier outputs.

    A failed stage fails the run. Each stage publishes all its outputs together once they are
    written, so a failure leaves the outputs of its last successful run in place.
    """
    files = spark.read.format("binaryFile").load(export_path, recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    fingerprint = files.agg(F.bit_xor(file_hash)).first()[0] or 0

    run_id, completed_stages = get_latest_run(spark, output_root)
    can_resume = (
        not fresh
        and 0 < len(completed_stages) < len(STAGES)
        and spark.read.json(f"{output_root}/runs/run={run_id}/*.json").first().input
        == fingerprint
    )
    if not can_resume:
        run_id, completed_stages = run_id + 1, []
        metadata = spark.range(1, numPartitions=1).select(
            F.lit(fingerprint).alias("input")
        )
        metadata.write.mode("overwrite").json(f"{output_root}/runs/run={run_id}")

    clean_dir = f"{output_root}/clean"
    for stage_index, stage in enumerate(STAGES):
        if stage_index in completed_stages:
            continue
        if stage == "clean":
            run_preparation(spark, export_path, output_root, input_format, same_header)
        elif stage == "sector":
            run_sector_analysis(
                spark, clean_dir, f"{output_root}/sector-output", strict=True
            )
        else:
            run_consumption_analysis(
                spark, clean_dir, f"{output_root}/conso-output", strict=True
            )
        metadata = spark.range(1, numPartitions=1).select(
            F.lit(stage).alias("name"), F.current_timestamp().alias("finished_at")
        )
        metadata.write.mode("overwrite").json(
            f"{output_root}/runs/run={run_id}/stage={stage_index}"
        )
    return read_final_reports(spark, output_root)


def get_latest_run(spark: SparkSession, output_root: str) -> tuple[int, list[int]]:
    """Return the latest run ID under ``output_root`` (0 if none) and its completed stages."""
    run_id = max(
        list_committed_versions(spark, f"{output_root}/runs", "run"), default=0
    )
    return run_id, list_committed_versions(
        spark, f"{output_root}/runs/run={run_id}", "stage"
    )


def read_final_reports(spark: SparkSession, output_root: str) -> DataFrame:
    """Read both final reports of a completed run, one row per entry.

    Raises ``RuntimeError`` if the latest run is incomplete, since the reports could then come from
    different inputs.
    """
    _, completed_stages = get_latest_run(spark, output_root)
    if len(completed_stages) < len(STAGES):
        raise RuntimeError(f"The latest run under {output_root} has not finished.")

    # Each report is a single file of at most six entries. A leading tab marks a continuation line.
    sector_report = spark.read.text(
        f"{output_root}/sector-output-final", wholetext=True
    )
    consumption_report = spark.read.text(
        f"{output_root}/conso-output-final", wholetext=True
    )
    reports = sector_report.withColumn("analysis", F.lit("sector")).unionByName(
        consumption_report.withColumn("analysis", F.lit("conso"))
    )
    heading_and_report = F.split("entry", "\t", 2)
    return (
        reports.select(
            "*", F.posexplode(F.split("value", r"\n(?!\t)")).alias("index", "entry")
        )
        .filter(F.col("entry") != "")
        .select(
            "analysis",
            (F.col("index") + 1).alias("position"),
            F.get(heading_and_report, 0).alias("heading"),
            F.get(heading_and_report, 1).alias("report"),
        )
    )


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export into the folder that both analyses read, and return its rows."""
    output_dir = new_work_dir(spark, "preparation")
    return run_preparation(
        spark, f"{data_dir}/export_lines.parquet", output_dir, "parquet"
    )


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw export and return both final reports."""
    output_root = new_work_dir(spark, "all-analyses")
    return run_all(
        spark, f"{data_dir}/export_lines.parquet", output_root, input_format="parquet"
    )


def write_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five result tables from the prepared files and return their entry counts."""
    input_path = f"{data_dir}/prepared_lines.parquet"
    root = new_work_dir(spark, "result-tables")
    run_sector_analysis(
        spark, input_path, f"{root}/sector-output", input_format="parquet"
    )
    run_consumption_analysis(
        spark, input_path, f"{root}/conso-output", input_format="parquet"
    )

    entry_counts = spark.read.parquet(f"{root}/conso-output").select(
        F.lit("conso-output").alias("result_table"), F.count("*").alias("entries")
    )
    is_entry_start = ~F.col("value").startswith("\t")
    for name in (
        "sector-output",
        "sector-output-final",
        "conso-output-minmax",
        "conso-output-final",
    ):
        lines = spark.read.text(f"{root}/{name}")
        entry_counts = entry_counts.union(
            lines.select(F.lit(name), F.count_if(is_entry_start))
        )
    return entry_counts
