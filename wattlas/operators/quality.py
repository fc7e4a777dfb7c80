"""Data quality checks for rows dropped during cleaning and issues in the remaining rows."""

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.ranking import MAX_BROADCAST_ROWS
from wattlas.operators.profiling import share_total
from wattlas.schema import (
    BUILT_SHARES,
    FIELDS,
    GEO_COLUMNS,
    MEASURES,
    SECTORS_WITH_PUBLISHED_AVERAGES,
    SECTORS,
    SURFACE_SHARES,
    is_complete,
)
from wattlas.sources.storage import ensure_checkpoint_dir

# Maximum allowed difference between a published average and total / sites, in MWh per site.
AVERAGE_TOLERANCE = 0.01


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, communes and residential MWh dropped in cleaning, by department and year.

    A commune counts as lost if it has no complete rows in that department and year.
    """
    raw_df = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    is_dropped = F.col("dropped")
    mwh = F.col("res_total_mwh")
    per_commune_df = (
        raw_df.withColumn("dropped", ~is_complete())
        .groupBy("department", "year", "commune_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_dropped).alias("dropped_rows"),
            F.sum(F.when(is_dropped & ~F.isnan(mwh), mwh)).alias("dropped_res_mwh"),
        )
    )
    is_lost = F.col("commune_code").isNotNull() & (
        F.col("dropped_rows") == F.col("n_rows")
    )
    return per_commune_df.groupBy("department", "year").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("dropped_rows").alias("dropped_rows"),
        (100 * F.sum("dropped_rows") / F.sum("n_rows")).alias("dropped_pct"),
        F.count("commune_code").alias("communes"),
        F.count_if(is_lost).alias("lost_communes"),
        F.coalesce(F.sum("dropped_res_mwh"), F.lit(0.0)).alias("dropped_res_mwh"),
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of missing columns and flag the patterns that cleaning drops."""
    raw_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").replace(
        float("nan"), None
    )
    columns = FIELDS + GEO_COLUMNS

    # Group by a null bitmask so that column names are resolved only once per pattern.
    mask = sum(
        F.when(F.isnull(name), 1 << bit).otherwise(0)
        for bit, name in enumerate(columns)
    )
    patterns_df = raw_df.groupBy(mask.alias("mask")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("commune_code").alias("communes")
    )
    missing_columns = F.filter(
        F.lit(columns), lambda _, bit: F.getbit("mask", bit) == 1
    )
    return patterns_df.select(
        F.array_join(missing_columns, ",").alias("pattern"),
        F.bit_count("mask").alias("n_columns"),
        "n_rows",
        "communes",
        (F.col("mask") % (1 << len(FIELDS)) != 0).alias("removed"),
    )


def build_audit_rules() -> dict[str, Column]:
    """Map each validation rule name to the condition under which a complete row violates it."""
    totals_without_sites, average_mismatches = [], []
    for prefix in SECTORS:
        sites = F.col(f"{prefix}_sites")
        total = F.col(f"{prefix}_total_mwh")
        totals_without_sites.append((sites == 0) & (total != 0))
        if prefix in SECTORS_WITH_PUBLISHED_AVERAGES:
            abs_diff = F.abs(F.col(f"{prefix}_avg_mwh") - F.try_divide(total, sites))
            average_mismatches.append((sites > 0) & (abs_diff > AVERAGE_TOLERANCE))

    return {
        "negative": F.least(*MEASURES) < 0,
        "rate_over_100": F.greatest(
            *[name for name in MEASURES if name.endswith("_pct")]
        )
        > 100,
        "total_without_sites": reduce(or_, totals_without_sites),
        "average_mismatch": reduce(or_, average_mismatches),
        "surface_sum": ~share_total(SURFACE_SHARES).eqNullSafe(100),
        "age_sum": ~share_total(BUILT_SHARES).eqNullSafe(100),
    }


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the complete rows and return one row per rule violation."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    violations = F.array(
        *[F.when(violated, name) for name, violated in build_audit_rules().items()]
    )
    return clean_df.select(
        "commune_code", "year", F.explode(violations).alias("rule_name")
    ).where(F.col("rule_name").isNotNull())


def repeated_commune_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (commune, year) keys and distinguish exact duplicates from conflicts."""
    ensure_checkpoint_dir(spark)
    keys = ["commune_code", "year"]
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=keys)

    # Duplicate keys are rare and can be found from the two key columns alone. Identical rows are
    # aggregated before the shuffle, and distinct versions of a hot key spread evenly over partitions.
    dup_keys_df = (
        df.groupBy(*keys).count().where(F.col("count") > 1).select(*keys).checkpoint()
    )
    candidates_df = df.select(*FIELDS)
    if dup_keys_df.count() <= MAX_BROADCAST_ROWS:
        candidates_df = candidates_df.join(F.broadcast(dup_keys_df), keys, "left_semi")
    versions_df = candidates_df.replace(float("nan"), None).groupBy(*FIELDS).count()

    n_versions = F.count("*")
    differing_columns = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, n_versions - 1),
            name,
        )
        for name in FIELDS
        if name not in keys
    ]
    return (
        versions_df.groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            n_versions.alias("n_versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .where(F.col("n_rows") > 1)
    )


def normalize_department_code(code: Column) -> Column:
    """Trim, uppercase and zero-pad a department code to match the reference table."""
    return F.regexp_replace(F.upper(F.trim(code)), r"\A(\d)\z", "0$1")


def reconcile_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate department codes, names and regions against the reference table.

    The analyses match codes exactly, so each malformed code counts as a separate department.
    """

    # Spark has no built-in Unicode normalization. The UDF runs on distinct variants, not every row.
    @F.pandas_udf("string")
    def normalize_name(names: pd.Series) -> pd.Series:
        return names.astype("string").str.strip(" ").str.casefold().str.normalize("NFC")

    raw_df = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    reference_df = spark.read.parquet(f"{data_dir}/departments.parquet").select(
        F.col("department").alias("matched_department"),
        F.col("department_name").alias("register_name"),
        F.col("region_code").alias("register_region"),
    )

    raw_code = F.col("department")
    matched_code = F.col("matched_department")
    # The reference table is a fixed list of about 100 departments, so it is safe to broadcast.
    variants_df = (
        raw_df.groupBy("department", "department_name", "region_code")
        .count()
        .join(
            F.broadcast(reference_df),
            normalize_department_code(raw_code) == matched_code,
            "left",
        )
        .withColumn(
            "same_name",
            normalize_name("department_name") == normalize_name("register_name"),
        )
    )

    name_differs = F.col("department_name") != F.col("register_name")
    checks = {
        "name_variants": name_differs & F.col("same_name"),
        "name_mismatches": name_differs & ~F.col("same_name"),
        "region_mismatches": F.col("region_code") != F.col("register_region"),
    }
    counts_df = variants_df.groupBy(raw_code, matched_code).agg(
        F.sum("count").alias("n_rows"),
        *[
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ],
    )
    status = (
        F.when(raw_code.isNull(), "missing")
        .when(matched_code.isNull(), "unknown")
        .when(raw_code == matched_code, "exact")
        .otherwise("repaired")
    )
    return counts_df.select(
        raw_code,
        matched_code,
        status.alias("status"),
        "n_rows",
        *[F.when(matched_code.isNotNull(), F.col(name)).alias(name) for name in checks],
    )
