"""Data profiling for an export: column statistics, coverage, share totals and sector means.

``describe_numeric``, ``rows_per_year`` and the raw stage of ``column_profile`` use all rows. The
other jobs use only complete rows, like the downstream analyses. ``run_exploration`` runs the full
profile from the export files.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.functions.ranking import values_at_positions, with_running_count
from wattlas.operators.sectors import AVERAGE_COLUMNS, with_sector_averages
from wattlas.schema import (
    BUILT_SHARES,
    EXPORT_SCHEMA,
    FIELDS,
    MEASURES,
    PREPARED_SCHEMA,
    SECTOR_LABELS,
    is_complete,
)
from wattlas.sources.delimited import CSV_OPTIONS, load_export
from wattlas.sources.storage import new_work_dir, published_together

NUMERIC_COLUMNS = ["year", *MEASURES]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def share_total(share_columns: list[str]) -> Column:
    """Sum the share columns in order and round half to even to an integer."""
    return F.rint(sum(F.col(name) for name in share_columns)).try_cast("long")


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column.

    Quartiles are linearly interpolated at position ``p * (n - 1)``, unlike those of
    ``DataFrame.summary``. Null and NaN values are excluded per column.
    """
    unpivoted = F.posexplode(F.array(*NUMERIC_COLUMNS)).alias("column", "value")
    values_df = df.select(unpivoted).dropna()

    ranks = [p * (F.col("n") - 1) for p in QUARTILES.values()]
    positions = F.array(
        *[bound for rank in ranks for bound in (F.floor(rank), F.ceil(rank))]
    )
    stats_df = values_at_positions(values_df, ["column"], positions, with_moments=True)

    quartiles = []
    for i, (name, rank) in enumerate(zip(QUARTILES, ranks)):
        lower = F.col("picked")[2 * i]
        upper = F.col("picked")[2 * i + 1]
        quartiles.append((lower + (rank - F.floor(rank)) * (upper - lower)).alias(name))
    column_name = F.lit(NUMERIC_COLUMNS)[F.col("column")].alias("column_name")
    # The left join preserves columns that are entirely null or NaN.
    columns_df = df.sparkSession.range(len(NUMERIC_COLUMNS), numPartitions=1).toDF(
        "column"
    )
    return (
        columns_df.join(stats_df, "column", "left")
        .select(
            column_name,
            "n",
            "mean_value",
            "std_value",
            "min_value",
            *quartiles,
            "max_value",
        )
        .fillna({"n": 0})
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and non-null count before and after cleaning, in one pass."""
    values = [
        F.nanvl(c, F.lit(None)) if c in MEASURES else c
        for c in EXPORT_SCHEMA.fieldNames()
    ]
    counts_df = df.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_complete()).alias("clean_rows"),
        F.array(*[F.count(value) for value in values]).alias("filled"),
    )

    raw_types = {field.name: field.dataType.simpleString() for field in EXPORT_SCHEMA}
    clean_types = {
        field.name: field.dataType.simpleString() for field in PREPARED_SCHEMA
    }
    clean_types["total_residences"] = "bigint"
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(f"{stage}_rows").alias("n_rows"),
            F.lit(list(types)).alias("names"),
            F.lit(list(types.values())).alias("dtypes"),
        )
        for stage, types in [("raw", raw_types), ("clean", clean_types)]
    ]
    position = F.col("position")
    non_null = F.when(F.col("stage") == "raw", F.col("filled")[position]).otherwise(
        F.col("n_rows")
    )
    return (
        counts_df.select("filled", F.inline(F.array(*stages)))
        .select("*", F.posexplode("names").alias("position", "column_name"))
        .select(
            "stage",
            "position",
            "column_name",
            F.col("dtypes")[position].alias("dtype"),
            non_null.alias("non_null"),
            "n_rows",
        )
    )


def compute_sector_means(clean_df: DataFrame) -> DataFrame:
    """Compute each sector's mean MWh per site, with and without infinite ratios, and its share.

    These are means of per-row ratios, not ratios of sums. ``pct`` uses the finite means, because
    a single infinite ratio would make every share meaningless.
    """
    sector_stats = []
    for label, name in zip(SECTOR_LABELS, AVERAGE_COLUMNS):
        ratio = F.col(name)
        is_finite = F.abs(ratio) < float("inf")
        sector_stats.append(
            F.struct(
                F.lit(label).alias("sector"),
                F.count_if(is_finite).alias("finite_rows"),
                F.count_if(~is_finite).alias("infinite_rows"),
                F.nanvl(F.avg(ratio), F.lit(None)).alias("mean_mwh"),
                F.avg(F.when(is_finite, ratio)).alias("finite_mean_mwh"),
            )
        )
    means_df = (
        with_sector_averages(clean_df)
        .agg(F.array(*sector_stats).alias("sectors"))
        .select(F.inline("sectors"))
    )
    sum_of_means = F.sum("finite_mean_mwh").over(Window.partitionBy())
    return means_df.withColumn(
        "pct", F.try_divide(100 * F.col("finite_mean_mwh"), sum_of_means)
    )


def build_overview(
    raw_df: DataFrame, audited_df: DataFrame, profile_df: DataFrame
) -> DataFrame:
    """Combine the key profiling metrics into rows of ``section``, ``item`` and ``value``.

    ``audited_df`` holds the clean rows with their share total; ``profile_df`` is the column profile.
    """
    stage_counts_df = profile_df.select("stage", "n_rows").distinct()
    share_totals_df = audited_df.groupBy("total_residences").count()
    n_zero = F.sum(F.when(F.col("total_residences") == 0, F.col("count")))
    zero_shares_df = share_totals_df.select(
        F.lit("zero_share"), F.coalesce(n_zero, F.lit(0))
    )
    raw_profile_df = profile_df.filter(F.col("stage") == "raw")
    sector_means_df = compute_sector_means(audited_df)
    sections = {
        "rows": stage_counts_df.union(zero_shares_df),
        "missing": raw_profile_df.select(
            "column_name", F.col("n_rows") - F.col("non_null")
        ),
        "year": raw_df.filter(F.col("year").isNotNull()).groupBy("year").count(),
        "share_total": share_totals_df,
        "sector_mean": sector_means_df.select("sector", "finite_mean_mwh"),
        "sector_pct": sector_means_df.select("sector", "pct"),
    }
    labelled_dfs = [
        section_df.toDF("item", "value").select(
            F.lit(section).alias("section"),
            F.col("item").cast("string"),
            F.col("value").cast("double"),
        )
        for section, section_df in sections.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def run_exploration(
    spark: SparkSession, export_path: str, output_dir: str, input_format: str = "text"
) -> DataFrame:
    """Profile, clean and audit export files, and return an overview by ``section`` and ``item``.

    Writes the typed rows (``raw``), numeric column ``statistics``, non-null counts for all
    ``columns``, the ``clean`` rows, their ``zero_shares`` subset, the ``rejected`` lines and the
    ``overview``.
    """
    output_names = [
        "raw",
        "statistics",
        "columns",
        "clean",
        "zero_shares",
        "rejected",
        "overview",
    ]
    output_paths = [f"{output_dir}/{name}" for name in output_names]
    with published_together(spark, export_path, output_paths) as staged_paths:
        staging_dirs = dict(zip(output_names, staged_paths))

        # Parse the text once so that later passes benefit from Parquet column pruning.
        parsed_df = load_export(
            spark, export_path, staging_dirs["rejected"], input_format
        )
        parsed_df.write.parquet(staging_dirs["raw"])
        raw_df = spark.read.schema(EXPORT_SCHEMA).parquet(staging_dirs["raw"])

        describe_columns(raw_df).write.parquet(staging_dirs["statistics"])
        profile_columns(raw_df).write.parquet(staging_dirs["columns"])

        clean_df = raw_df.select(*FIELDS).dropna()
        clean_df.write.options(**CSV_OPTIONS).csv(staging_dirs["clean"])

        audited_df = clean_df.withColumn("total_residences", share_total(BUILT_SHARES))
        audited_df.filter(F.col("total_residences") == 0).write.parquet(
            staging_dirs["zero_shares"]
        )

        overview_df = build_overview(
            raw_df, audited_df, spark.read.parquet(staging_dirs["columns"])
        )
        overview_df.write.parquet(staging_dirs["overview"])
    return spark.read.schema(overview_df.schema).parquet(f"{output_dir}/overview")


def explore_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export: row counts, missing values, years, share totals and sector means."""
    output_dir = new_work_dir(spark, "exploration")
    return run_exploration(
        spark, f"{data_dir}/export_lines.parquet", output_dir, "parquet"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the year and the 31 measures of the raw table."""
    return describe_columns(spark.read.parquet(f"{data_dir}/commune_year.parquet"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column before and after cleaning."""
    return profile_columns(spark.read.parquet(f"{data_dir}/commune_year.parquet"))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per year to check coverage."""
    raw_df = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    return (
        raw_df.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count("*").alias("n"))
    )


def age_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each row's seven construction-period shares, which should total 100."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    return clean_df.select(
        "commune_code", "year", share_total(BUILT_SHARES).alias("total_residences")
    )


def zero_share_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose construction-period shares sum to zero; other jobs still include them."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    audited_df = clean_df.select(
        *FIELDS, share_total(BUILT_SHARES).alias("total_residences")
    )
    return audited_df.filter(F.col("total_residences") == 0)


def share_total_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per construction-period share total and rank by descending frequency."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    frequencies_df = clean_df.groupBy(
        share_total(BUILT_SHARES).alias("total_residences")
    ).agg(F.count("*").alias("n"))
    # Totals have unbounded cardinality in corrupt data, so avoid ranking in a single partition.
    ranked_df = with_running_count(
        frequencies_df, [], [F.desc("n"), "total_residences"]
    )
    position = (F.col("n_before") + 1).cast("int")
    return ranked_df.select(position.alias("position"), "total_residences", "n")


def sector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean consumption per site and count the infinite ratios."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    return compute_sector_means(clean_df).drop("pct")


def sector_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's finite mean per site as a percentage of the sum of all six means."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    return compute_sector_means(clean_df).select(
        "sector",
        F.col("finite_mean_mwh").alias("mean_mwh"),
        F.bround("pct", 1).alias("pct"),
    )
