"""Curate the export: repair codes, quarantine invalid rows and record an outcome for every line.

Basic cleaning lets malformed codes, invalid measures and restated years through to the analyses.
This job writes a dataset in the same format without them. Each data line is assigned the first
outcome that applies:

- ``rejected``: it cannot be parsed.
- ``incomplete``: a field is still missing after the repairs.
- ``unknown_department``: its normalised department code is not in the department lookup.
- ``inconsistent``: its measures are out of range or contradict each other.
- ``superseded``: a later valid line has the same commune and year.
- ``kept``: it is the last valid line for its commune and year.

The text is read and parsed once. Outcomes are computed on a narrow audit log of source positions
and keys. Full rows are joined to that log only on source position, which is unique per line.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.operators.quality import build_audit_rules, normalize_department_code
from wattlas.schema import EXPORT_SCHEMA, FIELDS, GEO_COLUMNS, is_complete
from wattlas.sources.delimited import (
    CSV_OPTIONS,
    parse_lines,
    read_lines,
    materialize_with_line_numbers,
)
from wattlas.sources.storage import (
    check_safe_to_overwrite,
    new_work_dir,
    published_together,
)

REGISTER_FIELDS = ["department", "department_name", "region_code", "region_name"]

# Shares often fail to sum to 100, which does not justify dropping a commune's consumption.
DISQUALIFYING_RULES = [
    "negative",
    "rate_over_100",
    "total_without_sites",
    "average_mismatch",
]


def repair_departments(
    rows: DataFrame, departments: DataFrame, line_key: list[str]
) -> DataFrame:
    """Correct code, name and region from the lookup; add ``is_registered`` and ``repaired``."""
    lookup = departments.select(
        F.col("department").alias("tidy_code"),
        F.struct(*REGISTER_FIELDS).alias("entry"),
    )
    normalized = rows.withColumn(
        "tidy_code", normalize_department_code(F.col("department"))
    )
    entry = F.col("entry")
    differs = reduce(
        or_, [~entry[name].eqNullSafe(F.col(name)) for name in REGISTER_FIELDS]
    )
    return (
        salted_join(
            normalized, lookup, ["tidy_code"], line_key, "left", departments.count()
        )
        .withColumns(
            {
                "is_registered": entry.isNotNull(),
                "repaired": entry.isNotNull() & differs,
            }
        )
        .withColumns({name: F.coalesce(entry[name], name) for name in REGISTER_FIELDS})
        .drop("tidy_code", "entry")
    )


def restore_leading_zeros(audit_log: DataFrame, line_key: list[str]) -> DataFrame:
    """Pad each commune code to its longest observed variant that differs only in leading zeros."""
    code = F.col("commune_code")
    stripped = audit_log.withColumn("stem", F.ltrim(code, F.lit("0")))
    # Only the few communes with inconsistent zero padding need a lookup entry.
    target_lengths = (
        stripped.groupBy("stem")
        .agg(
            F.min(F.length(code)).alias("min_length"),
            F.max(F.length(code)).alias("full_length"),
        )
        .filter(F.col("min_length") < F.col("full_length"))
        .select("stem", "full_length")
        .checkpoint()
    )
    padded_code = F.coalesce(F.lpad("stem", F.col("full_length"), "0"), code)
    return (
        salted_join(
            stripped, target_lengths, ["stem"], line_key, "left", target_lengths.count()
        )
        .withColumn("repaired", F.col("repaired") | ~padded_code.eqNullSafe(code))
        .withColumn("commune_code", padded_code)
        .select(*audit_log.columns)
    )


def mark_duplicate_lines(audit_log: DataFrame, line_key: list[str]) -> DataFrame:
    """Derive ``outcome`` from ``fault``; each key's last valid line supersedes the earlier ones."""
    key = ["commune_code", "year"]
    duplicate_keys = (
        audit_log.filter(F.col("fault").isNull())
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_lines"),
            F.max(F.struct(*line_key)).alias("last_place"),
        )
        .filter(F.col("n_lines") > 1)
        .drop("n_lines")
        .checkpoint()
    )
    status = F.when(F.struct(*line_key) < F.col("last_place"), "superseded").otherwise(
        "kept"
    )
    return salted_join(
        audit_log, duplicate_keys, key, line_key, "left", duplicate_keys.count()
    ).select(
        *line_key,
        F.coalesce("fault", status).alias("outcome"),
        *key,
        "department",
        "repaired",
    )


def run_curation(
    spark: SparkSession,
    export_path: str,
    departments_path: str,
    output_dir: str,
    input_format: str = "text",
) -> DataFrame:
    """Curate export files against the Parquet department lookup and return the audit log.

    Kept rows are written, with repairs, to the headerless ``curated`` folder that both analyses
    read. All other lines are written unchanged to ``quarantine`` with their source position and
    outcome. Both folders are published together and overwrite those of an earlier run.

    Lines are ordered by file name, line number and, for table input, ``line_id``. The audit log
    holds that source position, the ``outcome``, the repaired ``commune_code``, ``year`` and
    ``department`` (null for rejected lines), and a ``repaired`` flag set if any field was changed.
    """
    outputs = [f"{output_dir}/curated", f"{output_dir}/quarantine"]
    check_safe_to_overwrite(spark, departments_path, outputs)
    with published_together(spark, export_path, outputs) as (
        curated_dir,
        quarantine_dir,
    ):
        lines = read_lines(spark, export_path, input_format, with_line_id=True)
        id_cols = ["line_id"] if "line_id" in lines.columns else []
        line_key = ["file_name", "line_no", *id_cols]
        parsed = (
            parse_lines(lines, EXPORT_SCHEMA, keep=[*id_cols, "line_text"])
            .withColumn("is_rejected", F.col("rejection").isNotNull())
            .drop("rejection", *GEO_COLUMNS)
        )
        data_lines = materialize_with_line_numbers(parsed).filter(F.col("line_no") > 1)
        rows = repair_departments(
            data_lines, spark.read.parquet(departments_path), line_key
        )

        rules = build_audit_rules()
        failure_reason = (
            F.when(F.col("is_rejected"), "rejected")
            .when(~is_complete(), "incomplete")
            .when(~F.col("is_registered"), "unknown_department")
            .when(
                reduce(or_, [rules[name] for name in DISQUALIFYING_RULES]),
                "inconsistent",
            )
        )
        validated = rows.select(
            *line_key,
            failure_reason.alias("fault"),
            "commune_code",
            "year",
            "department",
            "repaired",
        ).checkpoint()
        audit_log = mark_duplicate_lines(
            restore_leading_zeros(validated, line_key).checkpoint(), line_key
        )
        audit_log = audit_log.checkpoint()

        is_kept = F.col("outcome") == "kept"
        (
            rows.drop("commune_code")
            .join(audit_log.filter(is_kept).select(*line_key, "commune_code"), line_key)
            .select(*FIELDS)
            .write.options(**CSV_OPTIONS)
            .csv(curated_dir)
        )
        (
            audit_log.filter(~is_kept)
            .select(*line_key, "outcome")
            .join(rows.select(*line_key, "line_text"), line_key)
            .write.parquet(quarantine_dir)
        )
    return audit_log


def curate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the export, keep one valid row per commune and year, and return per-line outcomes."""
    audit_log = run_curation(
        spark,
        f"{data_dir}/export_lines.parquet",
        f"{data_dir}/departments.parquet",
        new_work_dir(spark, "curation"),
        "parquet",
    )
    return audit_log.drop("file_name", "line_no")
