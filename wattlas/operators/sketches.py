"""Approximate aggregations using mergeable sketches, with a single pass and a bounded shuffle.

``percentile_approx`` returns an input value with a rank error of at most ``n / accuracy``. Distinct
counts use HyperLogLog sketches with 2^14 registers, whose standard error is under 1%. Quantile
rollups use KLL sketches, which randomly downsample their values and can be merged.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.operators.bands import METRIC_BAND_COUNTS, summarise_communes
from wattlas.operators.profiling import QUARTILES
from wattlas.operators.sectors import with_dominant_sector
from wattlas.schema import FIELDS, MEASURES, SECTOR_LABELS, SECTORS
from wattlas.sources.storage import new_work_dir

HLL_LG_CONFIG_K = 14
KLL_K = 2000
TAIL_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_SCHEMA = (
    "department string, sector string, n_rows bigint, sketch binary, year int"
)


def approx_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the band cut points in one pass, with a rank error of about 0.01%."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    estimates = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("communes"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
            F.percentile_approx(metric, [j / q for j in range(1, q)], 10_000).alias(
                "cuts"
            ),
        )
        for metric, q in METRIC_BAND_COUNTS.items()
    ]
    return (
        summarise_communes(rows)
        .agg(F.array(*estimates).alias("metrics"))
        .select(F.inline("metrics"))
        .filter(F.col("communes") > 0)
        .withColumns({f"cut{i + 1}": F.get("cuts", i) for i in range(3)})
        .drop("cuts")
    )


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure by year to detect data drift between deliveries.

    Counts, minimums and maximums are exact. Quartiles have a rank error of at most 0.1%.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").replace(
        float("nan"), None
    )

    # Keep the measures in wide format. Grouping by measure would make Spark sort all values.
    profiles = []
    for name in MEASURES:
        # Hash the values because the HLL sketch accepts integers but not doubles.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), HLL_LG_CONFIG_K
        )
        profiles.append(
            F.struct(
                F.lit(name),
                F.count(name),
                F.min(name),
                F.max(name),
                F.percentile_approx(name, list(QUARTILES.values()), 1_000),
                F.hll_sketch_estimate(sketch),
            )
        )
    exact_cols = ["year", "column_name", "n", "min_value", "max_value"]
    quartiles = [F.get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)]
    return (
        rows.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.array(*profiles).alias("profiles"))
        .select("year", F.inline("profiles"))
        .toDF(*exact_cols, "quartiles", "n_distinct")
        .select(*exact_cols, *quartiles, "n_distinct")
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each sector's MWh per site, with a rank error of about 0.15%.

    Returns rows by department and year, by department, by year and overall; a null key means all.
    Sketches are built once per department and year, then merged for the rollups.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    mwh_per_site, sector_aggs = {}, []
    for prefix, label in SECTORS.items():
        sites = F.col(f"{prefix}_sites")
        mwh_per_site[prefix] = F.when(sites > 0, F.col(f"{prefix}_total_mwh") / sites)
        sector_aggs.append(
            F.struct(
                F.lit(label).alias("sector"),
                F.count(prefix).alias("n"),
                F.max(prefix).alias("max_value"),
                F.kll_sketch_agg_double(prefix, KLL_K).alias("sketch"),
            )
        )
    sketches = (
        rows.withColumns(mwh_per_site)
        .groupBy("department", "year")
        .agg(F.array(*sector_aggs).alias("sectors"))
        .select("department", "year", F.inline("sectors"))
        .filter(F.col("n") > 0)
    )

    keys = ["sector", "department", "year"]
    grouping_sets = [keys, ["sector", "department"], ["sector", "year"], ["sector"]]
    merged = sketches.groupingSets(grouping_sets, *keys).agg(
        F.sum("n").alias("n"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", KLL_K).alias("sketch"),
    )
    percentiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)).alias(name)
        for name, fraction in TAIL_PERCENTILES.items()
    ]
    return merged.select(*keys, "n", "max_value", *percentiles)


def store_commune_sketches(rows: DataFrame, sketch_dir: str) -> None:
    """Write an HLL sketch of the commune codes per department, dominant sector and year.

    Only the year partitions present in ``rows`` are overwritten, so incremental loads leave other
    years untouched and reruns are idempotent.
    """
    sector = F.lit(SECTOR_LABELS)[F.col("sector_ord")]
    # Hash the code because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("commune_code"), HLL_LG_CONFIG_K)
    (
        with_dominant_sector(rows.dropna(subset=FIELDS))
        .groupBy("department", sector.alias("sector"), "year")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(sketch_dir)
    )


def estimate_cumulative_communes(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Merge stored sketches cumulatively by year, per department and nationally (null key)."""
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(sketch_dir)
    keys = ["department", "sector", "year"]
    merged = sketches.groupingSets([keys, ["sector", "year"]], *keys).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = Window.partitionBy("department", "sector").orderBy("year")
    return merged.select(
        *keys,
        F.sum("n_rows").over(cumulative_window).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "communes"
        ),
    )


def approx_distinct_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct count of communes per dominant sector for each year."""
    sketch_dir = new_work_dir(spark, "commune-sketches")
    store_commune_sketches(
        spark.read.parquet(f"{data_dir}/commune_year.parquet"), sketch_dir
    )
    return estimate_cumulative_communes(spark, sketch_dir)
