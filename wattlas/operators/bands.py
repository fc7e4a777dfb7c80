"""Bucket communes into residential consumption bands and profile each band's housing.

Pipeline steps:

1. ``extract_features``: derive consumption per site and five housing factors for each row with
   residential sites.
2. ``summarise_communes``: aggregate to one row per commune (mean consumption, latest factors).
3. ``compute_quantile_cuts``: compute cut points that give bands of roughly equal size.
4. ``with_band_ordinals``: assign each commune a band for every metric.
5. ``profile_bands``: label the most frequent classes in each consumption band.

``run_consumption_analysis`` runs the pipeline from the prepared files to the written report.

The summary is the only step that shuffles rows by commune. It is read several times, so the
jobs checkpoint it to avoid rescanning the 41 source columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.functions.exact_sums import exact_sum_to_double, to_exact_parts, exact_sum
from wattlas.functions.ranking import values_at_positions
from wattlas.schema import BUILT_SHARES, FIELDS, PREPARED_SCHEMA, SURFACE_SHARES
from wattlas.sources.delimited import (
    parse_lines,
    read_lines,
    quarantine_rejected_lines,
    materialize_with_line_numbers,
)
from wattlas.sources.storage import (
    ensure_checkpoint_dir,
    new_work_dir,
    published_together,
)

# Report labels for the surface and age classes, indexed by class ordinal.
SURFACE_LABELS = [
    "Surfaces petites(<30m2)",
    "Surfaces moyennes(>=30,<100m2)",
    "Surfaces larges(>=100m2)",
]
AGE_LABELS = [
    "Résidences anciennes(<=1970)",
    "Résidences âge moyen(>1970, <=2010)",
    "Résidences récentes(>2010)",
]

# Report label parts for each banded metric: (title, band names from low to high, unit).
BAND_LABEL_SPECS = {
    "conso": ("Conso", ["très basse", "basse", "modérée", "élevée"], "MWh"),
    "housing": ("Taux logements coll.", ["très bas", "bas", "moyen", "élevé"], "%"),
    "heating": ("Taux chauff. électr.", ["très bas", "bas", "moyen", "élevé"], "%"),
    "population": ("Nb habitants", ["bas", "moyen", "élevé"], ""),
}

METRIC_BAND_COUNTS = {
    metric: len(band_names) for metric, (_, band_names, _) in BAND_LABEL_SPECS.items()
}
FACTOR_CLASS_COUNTS = {
    "housing": 4,
    "surface": 3,
    "age": 3,
    "heating": 4,
    "population": 3,
}
ATTRIBUTES = ["housing", "surface_ord", "age_ord", "heating", "population"]

# The share columns that make up each surface and age class.
SURFACE_CLASSES = [SURFACE_SHARES[:1], SURFACE_SHARES[1:5], SURFACE_SHARES[5:]]
AGE_CLASSES = [BUILT_SHARES[:3], BUILT_SHARES[3:6], BUILT_SHARES[6:]]

# Classes whose shares differ by less than this many percentage points are treated as tied.
SHARE_TOLERANCE = 0.01

# Consumption is rounded to this many decimal places before summing.
CONSO_DECIMALS = 9


def dominant_class(classes: list[list[str]]) -> Column:
    """Return the ordinal of the first class whose total share is within tolerance of the maximum."""
    totals = [sum(F.col(name) for name in share_cols) for share_cols in classes]
    max_total = F.greatest(*totals)
    return F.coalesce(
        *[
            F.when(max_total - total < SHARE_TOLERANCE, i)
            for i, total in enumerate(totals[:-1])
        ],
        F.lit(len(totals) - 1),
    )


def feature_columns() -> list[Column]:
    """Return column expressions for commune, year, consumption per site and five housing factors."""
    return [
        F.col("commune_code"),
        F.col("year"),
        F.col("res_avg_mwh").alias("conso"),
        F.col("collective_housing_pct").alias("housing"),
        dominant_class(SURFACE_CLASSES).alias("surface_ord"),
        dominant_class(AGE_CLASSES).alias("age_ord"),
        F.col("electric_heating_pct").alias("heating"),
        F.col("population"),
    ]


def extract_features(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Filter out rows with zero residential sites and select the ``carry`` and feature columns."""
    return df.filter(~F.col("res_sites").eqNullSafe(0)).select(
        *carry, *feature_columns()
    )


def aggregate_commune_totals(
    features_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate features into per-commune totals that can be merged incrementally.

    The means are later compared with cut points drawn from those same means, so they must be
    independent of row order down to the last digit. Consumption is therefore summed exactly,
    even for arbitrarily large corrupt values. Evaluation is lazy and scans the input once.
    """
    df = features_df.withColumn(
        "conso_parts", to_exact_parts(F.col("conso"), CONSO_DECIMALS)
    )
    return df.groupBy(*within, "commune_code").agg(
        F.count("*").alias("n_rows"),
        exact_sum("conso_parts").alias("conso_sum"),
        F.max(F.struct("year", *ATTRIBUTES)).alias("latest"),
    )


def summarise_totals(totals_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Derive each commune's mean consumption and latest attributes from its totals."""
    conso_sum = exact_sum_to_double(F.col("conso_sum"), CONSO_DECIMALS)
    return totals_df.select(
        *within,
        "commune_code",
        "n_rows",
        F.col("latest.year").alias("last_year"),
        (conso_sum / F.col("n_rows")).alias("conso"),
        *[f"latest.{name}" for name in ATTRIBUTES],
    )


def summarise_communes(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Summarise complete rows per commune, optionally also grouping by department or year."""
    features_df = extract_features(
        df, carry=[name for name in within if name != "year"]
    )
    return summarise_totals(aggregate_commune_totals(features_df, within), within)


def compute_quantile_cuts(
    summary_df: DataFrame,
    band_counts: dict[str, int] = METRIC_BAND_COUNTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``communes`` count, minimum, maximum and ``cuts`` array for each metric.

    With n communes and q bands, cut j is the value at 0-based position ``j * (n // q)``. Integer
    division is applied first, so these are not standard quantiles: 1 to 7 yield cuts 2, 3 and 4.
    """
    metric, n = F.col("metric"), F.col("n")
    positions = F.coalesce(
        *[
            F.when(metric == name, F.array(*[j * F.floor(n / q) for j in range(1, q)]))
            for name, q in band_counts.items()
        ]
    )
    unpivoted_df = summary_df.unpivot(
        list(within), list(band_counts), "metric", "value"
    )
    return values_at_positions(
        unpivoted_df, [*within, "metric"], positions
    ).withColumnsRenamed({"n": "communes", "picked": "cuts"})


def assign_band(value: Column, cuts: Sequence[Column | float]) -> Column:
    """Return the band ordinal, which is the number of cut points at or below ``value``.

    Lower bounds are inclusive, and equal values always fall in the same band.
    """
    return sum(((value >= cut).cast("int") for cut in cuts), F.lit(0))


def with_band_ordinals(summary_df: DataFrame, cuts_df: DataFrame) -> DataFrame:
    """Add ``conso_ord``, ``housing_ord``, ``heating_ord`` and ``population_ord`` to a summary.

    There are eleven cuts regardless of data size, so they are inlined as literals to avoid a join.
    """
    cuts_by_metric = dict(cuts_df.select("metric", "cuts").collect())
    return summary_df.withColumns(
        {
            f"{name}_ord": assign_band(F.col(name), cuts_by_metric.get(name, []))
            for name in METRIC_BAND_COUNTS
        }
    )


def assign_commune_bands(df: DataFrame) -> DataFrame:
    """Aggregate complete rows to one summary row per commune, with all band and class ordinals."""
    ensure_checkpoint_dir(df.sparkSession)
    summary_df = summarise_communes(df).checkpoint()
    return with_band_ordinals(summary_df, compute_quantile_cuts(summary_df))


def format_bound(bound: Column) -> Column:
    """Format a bound truncated to two decimals, without trailing zeros: 0.29, 4.99, 1200.

    Rounding to ten decimals first prevents 0.29, stored as 0.28999..., from truncating to 0.28.
    """
    truncated = F.regexp_extract(F.format_string("%.10f", bound), r"^-?\d+\.\d\d", 0)
    return F.regexp_replace(truncated, r"^-(?=0\.00$)|\.?0+$", "")


def label_bands(cuts_df: DataFrame) -> DataFrame:
    """Return the bounds and label for each metric and band, e.g. ``Conso basse(>=4,<4.5MWh)``."""
    name_exprs, unit_exprs = [], []
    for metric, (title, levels, unit) in BAND_LABEL_SPECS.items():
        is_metric = F.col("metric") == metric
        name_exprs.append(
            F.when(is_metric, F.lit([f"{title} {level}" for level in levels]))
        )
        unit_exprs.append(F.when(is_metric, unit))

    lower = F.get("cuts", F.col("band_ord") - 1)
    upper = F.get("cuts", "band_ord")
    bounds_text = F.concat_ws(
        ",",
        F.when(lower.isNotNull(), F.concat(F.lit(">="), format_bound(lower))),
        F.when(upper.isNotNull(), F.concat(F.lit("<"), format_bound(upper))),
    )
    return cuts_df.select(
        "*", F.posexplode(F.coalesce(*name_exprs)).alias("band_ord", "name")
    ).select(
        "metric",
        "band_ord",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        F.format_string("%s(%s%s)", "name", bounds_text, F.coalesce(*unit_exprs)).alias(
            "label"
        ),
    )


def compute_modal_classes(communes_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's size and modal class per factor, breaking ties by lowest ordinal.

    Modes are computed independently, so there may be no commune with all five modal classes.
    """
    ordinal_cols = [f"{factor}_ord" for factor in FACTOR_CLASS_COUNTS]
    return communes_df.groupBy(*group_cols).agg(
        F.count("*").alias("communes"),
        *[F.mode(name, deterministic=True).alias(name) for name in ordinal_cols],
    )


def count_factor_classes(communes_df: DataFrame) -> DataFrame:
    """Count communes per consumption band for all 17 factor classes, including zero counts."""
    count_exprs = [
        F.array(
            *[F.count_if(F.col(f"{factor}_ord") == i) for i in range(n_classes)]
        ).alias(factor)
        for factor, n_classes in FACTOR_CLASS_COUNTS.items()
    ]
    mode = F.array_position("counts", F.array_max("counts")) - 1
    return (
        communes_df.groupBy("conso_ord")
        .agg(*count_exprs)
        .unpivot("conso_ord", list(FACTOR_CLASS_COUNTS), "factor", "counts")
        .select("*", F.posexplode("counts").alias("class_ord", "n"))
        .withColumn("is_mode", F.col("class_ord") == mode)
        .drop("counts")
    )


def profile_bands(summary_df: DataFrame, cuts_df: DataFrame) -> DataFrame:
    """Return the labelled modal classes of each non-empty consumption band, in report order.

    ``cuts_df`` is evaluated twice, so it should be persisted or checkpointed.
    """
    labels = {"surface": SURFACE_LABELS, "age": AGE_LABELS}
    labels.update(
        {metric: [""] * count for metric, count in METRIC_BAND_COUNTS.items()}
    )
    for band in label_bands(cuts_df).collect():
        labels[band.metric][band.band_ord] = band.label

    profiles_df = compute_modal_classes(
        with_band_ordinals(summary_df, cuts_df), ["conso_ord"]
    ).select(
        "conso_ord",
        F.lit(labels["conso"])[F.col("conso_ord")].alias("conso_band"),
        "communes",
        *[
            F.lit(labels[name])[F.col(f"{name}_ord")].alias(name)
            for name in FACTOR_CLASS_COUNTS
        ],
    )
    # The unpartitioned window is safe because there are at most four rows.
    return profiles_df.select(
        F.row_number().over(Window.orderBy("conso_band")).alias("position"),
        "*",
        F.concat_ws("\n\t", F.lit(""), *FACTOR_CLASS_COUNTS).alias("report"),
    )


def run_consumption_analysis(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    strict: bool = False,
    input_format: str = "text",
) -> DataFrame:
    """Profile each consumption band from the prepared files and return the report.

    With ``OUT`` as the output prefix, writes the commune summary to ``OUT`` as Parquet. Each
    metric's minimum, maximum and cuts go to ``OUT-minmax`` and the report to ``OUT-final``, both
    as tab-separated text. Invalid lines are quarantined in ``OUT-rejected``, or fail the job if
    ``strict`` is set. Either all outputs are published or none are.
    """
    output_paths = [
        output_prefix + suffix for suffix in ("", "-minmax", "-final", "-rejected")
    ]
    with published_together(spark, input_path, output_paths) as staging_dirs:
        summary_dir, cuts_dir, final_dir, quarantine_dir = staging_dirs

        # Materialize the features once for both the quarantine output and the summary.
        parsed_df = parse_lines(
            read_lines(spark, input_path, input_format), PREPARED_SCHEMA
        )
        features_df = parsed_df.select(
            "place", "rejection", "res_sites", *feature_columns()
        )
        valid_df = quarantine_rejected_lines(
            materialize_with_line_numbers(features_df), quarantine_dir, strict
        )
        summary_df = summarise_totals(
            aggregate_commune_totals(valid_df.filter(F.col("res_sites") != 0))
        )
        summary_df.write.parquet(summary_dir)
        summary_df = spark.read.schema(summary_df.schema).parquet(summary_dir)
        cuts_df = compute_quantile_cuts(summary_df).checkpoint()
        profiles_df = profile_bands(summary_df, cuts_df).checkpoint()

        # The cuts and the report have at most four rows each, so write each as a single file.
        metric_stats = F.concat(F.array("min_value", "max_value"), "cuts").cast(
            "array<string>"
        )
        (
            cuts_df.coalesce(1)
            .sortWithinPartitions("metric")
            .select(F.concat_ws("\t", "metric", metric_stats))
            .write.text(cuts_dir)
        )
        (
            profiles_df.coalesce(1)
            .sortWithinPartitions("position")
            .select(F.concat_ws("\t", "conso_band", "report"))
            .write.text(final_dir)
        )
    return profiles_df


def consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumption analysis on the prepared Parquet lines and return the band profiles."""
    output_prefix = f"{new_work_dir(spark, 'consumption-analysis')}/conso-output"
    input_path = f"{data_dir}/prepared_lines.parquet"
    return run_consumption_analysis(
        spark, input_path, output_prefix, input_format="parquet"
    )


def residential_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and the surface and age labels of each row with residential sites."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return extract_features(df).select(
        "commune_code",
        "year",
        "conso",
        "housing",
        "surface_ord",
        F.lit(SURFACE_LABELS)[F.col("surface_ord")].alias("surface"),
        "age_ord",
        F.lit(AGE_LABELS)[F.col("age_ord")].alias("age"),
        "heating",
        "population",
    )


def large_surface_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's share of dwellings over 80 m² (a wider range than the large class)."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    share = F.col("surface_80_100_pct") + F.col("surface_gt100_pct")
    return df.select("commune_code", "year", share.alias("large_surface_pct"))


def old_residence_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's share of homes built up to 1945 (a narrower range than the old class)."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    share = F.col("built_pre1919_pct") + F.col("built_1919_1945_pct")
    return df.select("commune_code", "year", share.alias("old_residence_pct"))


def commune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's unweighted mean consumption across years and its latest attributes."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return summarise_communes(df)


def cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max and cuts of the four metrics; ``cut3`` is null for population."""
    ensure_checkpoint_dir(spark)
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    summary_df = summarise_communes(df).select(*METRIC_BAND_COUNTS).checkpoint()
    cut_columns = {f"cut{i + 1}": F.get("cuts", i) for i in range(3)}
    return compute_quantile_cuts(summary_df).withColumns(cut_columns).drop("cuts")


def classify_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each commune a consumption band and a class for each housing factor."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    ordinal_cols = [f"{factor}_ord" for factor in FACTOR_CLASS_COUNTS]
    return assign_commune_bands(df).select("commune_code", "conso_ord", *ordinal_cols)


def band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and labels of all 15 bands, including empty ones."""
    ensure_checkpoint_dir(spark)
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    summary_df = summarise_communes(df).select(*METRIC_BAND_COUNTS).checkpoint()
    return label_bands(compute_quantile_cuts(summary_df))


def band_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate consumption bands against each factor's classes and flag the modes."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return count_factor_classes(assign_commune_bands(df))


def band_factor_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumption band's commune count and five modal class ordinals."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    return compute_modal_classes(assign_commune_bands(df), ["conso_ord"])
