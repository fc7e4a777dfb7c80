"""Intermediate results of the cleaning and the two analyses, as one table per step.

The report jobs output only final results. These jobs expose the intermediate values for the typed
``commune_year`` table, so that an unexpected report line can be traced back to its source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.ranking import with_running_count
from wattlas.operators.bands import (
    AGE_CLASSES,
    AGE_LABELS,
    ATTRIBUTES,
    METRIC_BAND_COUNTS,
    SURFACE_CLASSES,
    SURFACE_LABELS,
    with_band_ordinals,
    dominant_class,
    label_bands,
    profile_bands,
    compute_quantile_cuts,
    summarise_communes,
)
from wattlas.operators.sectors import (
    format_sector_counts,
    select_top_departments,
    compute_sector_standings,
    with_dominant_sector,
)
from wattlas.schema import FIELDS, GEO_COLUMNS, PREPARED_SCHEMA
from wattlas.sources.delimited import CSV_OPTIONS
from wattlas.sources.storage import ensure_checkpoint_dir, new_work_dir


def drop_geo_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows without the boundary and centroid columns, which no report uses."""
    return spark.read.parquet(f"{data_dir}/commune_year.parquet").drop(*GEO_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows: those with no null or NaN outside the geometry columns."""
    return (
        spark.read.parquet(f"{data_dir}/commune_year.parquet")
        .drop(*GEO_COLUMNS)
        .dropna()
    )


def filter_served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input of the residential analysis: complete rows with residential sites."""
    rows = (
        spark.read.parquet(f"{data_dir}/commune_year.parquet")
        .drop(*GEO_COLUMNS)
        .dropna()
    )
    return rows.filter(F.col("res_sites") != 0)


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete rows as prepared CSV files for the report jobs, and read them back."""
    clean_dir = new_work_dir(spark, "clean")
    rows = (
        spark.read.parquet(f"{data_dir}/commune_year.parquet").select(*FIELDS).dropna()
    )
    rows.write.options(**CSV_OPTIONS).csv(clean_dir)
    # Unlike raw input lines, typed rows can contain line breaks or empty strings.
    reader = spark.read.schema(PREPARED_SCHEMA).options(**CSV_OPTIONS)
    return reader.csv(clean_dir, multiLine=True, lineSep="\n", mode="FAILFAST").fillna(
        ""
    )


def dominant_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's shares of small, medium and large dwellings, and the dominant class."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    shares = zip(["small_pct", "medium_pct", "large_pct"], SURFACE_CLASSES)
    return rows.select(
        "commune_code",
        "year",
        *[sum(F.col(c) for c in share_cols).alias(name) for name, share_cols in shares],
        dominant_class(SURFACE_CLASSES).alias("surface_ord"),
    ).withColumn("surface", F.lit(SURFACE_LABELS)[F.col("surface_ord")])


def dominant_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's shares of old, mid-age and recent dwellings, and the dominant class."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    shares = zip(["old_pct", "middle_pct", "recent_pct"], AGE_CLASSES)
    return rows.select(
        "commune_code",
        "year",
        *[sum(F.col(c) for c in share_cols).alias(name) for name, share_cols in shares],
        dominant_class(AGE_CLASSES).alias("age_ord"),
    ).withColumn("age", F.lit(AGE_LABELS)[F.col("age_ord")])


def commune_mean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's mean MWh per residential site and the number of rows averaged."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return summarise_communes(rows).select("commune_code", "n_rows", "conso")


def commune_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's representative housing attributes and their source year."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return summarise_communes(rows).select("commune_code", "last_year", *ATTRIBUTES)


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values used to compute the cut points, with one row per commune and metric."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return summarise_communes(rows).unpivot(
        "commune_code", list(METRIC_BAND_COUNTS), "metric", "value"
    )


def metric_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each metric across communes."""
    return (
        unpivot_metrics(spark, data_dir)
        .groupBy("metric")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )


def quartile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cut points of each four-band metric: consumption, housing and heating."""
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    band_counts = {
        metric: count for metric, count in METRIC_BAND_COUNTS.items() if count == 4
    }
    cuts = compute_quantile_cuts(
        summarise_communes(rows).select(*band_counts).checkpoint(), band_counts
    )
    return cuts.select(
        "metric", *[F.get("cuts", i).alias(f"cut{i + 1}") for i in range(3)]
    )


def tertile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two cut points that split population into three bands."""
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    band_counts = {
        metric: count for metric, count in METRIC_BAND_COUNTS.items() if count == 3
    }
    cuts = compute_quantile_cuts(
        summarise_communes(rows).select(*band_counts).checkpoint(), band_counts
    )
    return cuts.select(
        "metric", *[F.get("cuts", i).alias(f"cut{i + 1}") for i in range(2)]
    )


def band_by_metric(rows: DataFrame, metric: str) -> DataFrame:
    """Return each commune's value for ``metric`` with its band ordinal, bounds and label."""
    ensure_checkpoint_dir(rows.sparkSession)
    summary = summarise_communes(rows).select("commune_code", metric).checkpoint()
    cuts = compute_quantile_cuts(
        summary, {metric: METRIC_BAND_COUNTS[metric]}
    ).checkpoint()
    # Broadcast the lookup table, which has only three or four rows (one per band).
    band_lookup = F.broadcast(label_bands(cuts))
    return (
        with_band_ordinals(summary, cuts)
        .join(band_lookup, F.col(f"{metric}_ord") == F.col("band_ord"))
        .select(
            "commune_code",
            metric,
            f"{metric}_ord",
            "lower_bound",
            "upper_bound",
            "label",
        )
    )


def band_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's consumption with its assigned band and bounds."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return band_by_metric(rows, "conso")


def band_heating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's electric heating share with its assigned band and bounds."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return band_by_metric(rows, "heating")


def band_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's collective housing share with its assigned band and bounds."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return band_by_metric(rows, "housing")


def band_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's population with its assigned band and bounds."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return band_by_metric(rows, "population")


def sector_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's six sector counts, formatted as in the counts report."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    sector_stats = compute_sector_standings(with_dominant_sector(rows), ["department"])
    return sector_stats.select(
        "department", format_sector_counts(F.col("counts")).alias("report")
    )


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lines of the counts report in output order, sorted bytewise by department."""
    lines = with_running_count(
        sector_counts_report(spark, data_dir), [], ["department"]
    )
    position = (F.col("n_before") + 1).cast("int")
    return lines.select(position.alias("position"), "department", "report").orderBy(
        "position"
    )


def sector_leaders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sector report for the typed table, with one row per line."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    sector_stats = compute_sector_standings(with_dominant_sector(rows), ["department"])
    return select_top_departments(sector_stats).select("position", "sector", "report")


def consumption_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final consumption report for the typed table, with one row per entry."""
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    summary = summarise_communes(rows).checkpoint()
    profiles = profile_bands(summary, compute_quantile_cuts(summary).checkpoint())
    return profiles.select("position", "conso_band", "report")
