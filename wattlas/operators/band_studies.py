"""Additional consumption band analyses: alternative binning, transitions, associations and samples.

All jobs build on the commune summary and factor classes from ``wattlas.operators.bands``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.functions.ranking import (
    MAX_BROADCAST_ROWS,
    values_at_positions,
    with_running_count,
)
from wattlas.operators.bands import (
    FACTOR_CLASS_COUNTS,
    METRIC_BAND_COUNTS,
    assign_commune_bands,
    assign_band,
    count_factor_classes,
    compute_modal_classes,
    compute_quantile_cuts,
    summarise_communes,
)
from wattlas.schema import FIELDS
from wattlas.sources.storage import ensure_checkpoint_dir, new_work_dir

FACTOR_ORDINALS = [f"{factor}_ord" for factor in FACTOR_CLASS_COUNTS]

TYPICAL_COMMUNES = 10
NATURAL_BREAK_ROUNDS = 20
SAMPLE_RATE_DENOMINATOR = 10

# Scale and threshold of the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def assign_bands_by_group(
    rows: DataFrame, group_col: str, band_counts: dict[str, int]
) -> DataFrame:
    """Summarise communes and assign bands using quantile cut points per department or year.

    Adds ``<metric>_cuts`` and ``<metric>_ord`` for each metric in ``band_counts``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    summary = summarise_communes(rows, within=[group_col]).checkpoint()
    cuts = (
        compute_quantile_cuts(summary, band_counts, within=[group_col])
        .groupBy(group_col)
        .pivot("metric", list(band_counts))
        .agg(F.first("cuts"))
        .withColumnsRenamed({metric: f"{metric}_cuts" for metric in band_counts})
        .checkpoint()
    )
    if cuts.count() <= MAX_BROADCAST_ROWS:
        cuts = F.broadcast(cuts)
    return summary.join(cuts, group_col).withColumns(
        {
            f"{name}_ord": assign_band(
                F.col(name), [F.get(f"{name}_cuts", i) for i in range(q - 1)]
            )
            for name, q in band_counts.items()
        }
    )


def consumption_profile_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the consumption bands in each department, using per-department cut points."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    communes = assign_bands_by_group(
        rows, "department", METRIC_BAND_COUNTS
    ).withColumns(
        {
            "lower_bound": F.get("conso_cuts", F.col("conso_ord") - 1),
            "upper_bound": F.get("conso_cuts", "conso_ord"),
        }
    )
    return compute_modal_classes(
        communes, ["department", "conso_ord", "lower_bound", "upper_bound"]
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between consumption bands.

    Cut points are computed per year, so a uniform rise in consumption (e.g. from a cold winter)
    causes no band changes.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    yearly_bands = assign_bands_by_group(
        rows, "year", {"conso": METRIC_BAND_COUNTS["conso"]}
    )

    commune_window = Window.partitionBy("commune_code").orderBy("year")
    is_consecutive_year = F.lag("year").over(commune_window) + 1 == F.col("year")
    transitions = yearly_bands.select(
        "year",
        F.when(is_consecutive_year, F.lag("conso_ord").over(commune_window)).alias(
            "from_ord"
        ),
        F.col("conso_ord").alias("to_ord"),
    ).filter(F.col("from_ord").isNotNull())

    from_band_total = F.sum("communes").over(Window.partitionBy("year", "from_ord"))
    return (
        transitions.groupBy("year", "from_ord", "to_ord")
        .agg(F.count("*").alias("communes"))
        .withColumn("pct", 100 * F.col("communes") / from_band_total)
    )


def consumption_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile consumption deciles using mean housing metrics instead of modal classes."""
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    summary = summarise_communes(rows).checkpoint()
    deciles = compute_quantile_cuts(summary, {"conso": 10}).first()
    band_ord = assign_band(F.col("conso"), deciles.cuts if deciles else [])
    return summary.groupBy(band_ord.alias("band_ord")).agg(
        F.count("*").alias("communes"),
        F.min("conso").alias("min_conso"),
        F.max("conso").alias("max_conso"),
        *[F.avg(metric).alias(f"mean_{metric}") for metric in METRIC_BAND_COUNTS],
        (100 * F.count_if(F.col("surface_ord") == 2) / F.count("*")).alias(
            "large_surface_pct"
        ),
        (100 * F.count_if(F.col("age_ord") == 0) / F.count("*")).alias("old_age_pct"),
    )


def natural_break_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute natural-break consumption bands, starting from equal-frequency cut points.

    Uses Lloyd's algorithm (k-means) in one dimension. Each iteration moves every cut point to the
    midpoint of its two adjacent band means; a cut point next to an empty band is left unchanged.
    """
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    communes = summarise_communes(rows).select("conso").checkpoint()
    quartiles = compute_quantile_cuts(
        communes, {"conso": METRIC_BAND_COUNTS["conso"]}
    ).first()
    conso = F.col("conso")

    initial_cuts = cuts = quartiles.cuts if quartiles else []
    for _ in range(NATURAL_BREAK_ROUNDS):
        means = dict(
            communes.groupBy(assign_band(conso, cuts).alias("band"))
            .avg("conso")
            .collect()
        )
        updated_cuts = [
            (means[i] + means[i + 1]) / 2 if i in means and i + 1 in means else cut
            for i, cut in enumerate(cuts)
        ]
        if updated_cuts == cuts:
            break
        cuts = updated_cuts

    bounds = F.lit(cuts).cast("array<double>")
    band_ord = F.col("band_ord")
    return (
        communes.withColumn("band_ord", assign_band(conso, cuts))
        .groupBy(band_ord)
        .agg(
            F.get(bounds, band_ord - 1).alias("lower_bound"),
            F.get(bounds, band_ord).alias("upper_bound"),
            F.count("*").alias("communes"),
            F.avg(conso).alias("mean_conso"),
            F.count_if(assign_band(conso, initial_cuts) != band_ord).alias("moved_in"),
        )
    )


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramér's V between each housing factor and the consumption band."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    # The windows below run over at most 68 contingency table cells.
    cells = (
        count_factor_classes(assign_commune_bands(rows))
        .withColumn("total", F.sum("n").over(Window.partitionBy("factor")))
        .withColumn(
            "in_band", F.sum("n").over(Window.partitionBy("factor", "conso_ord"))
        )
        .withColumn(
            "in_class", F.sum("n").over(Window.partitionBy("factor", "class_ord"))
        )
        .filter(F.col("in_class") > 0)
    )

    expected = F.col("in_band").cast("double") * F.col("in_class") / F.col("total")
    factor_stats = cells.groupBy("factor").agg(
        F.sum("n").alias("communes"),
        F.sum((F.col("n") - expected) ** 2 / expected).alias("chi_square"),
        (F.size(F.collect_set("conso_ord")) - 1).alias("band_dof"),
        (F.size(F.collect_set("class_ord")) - 1).alias("class_dof"),
    )
    max_chi_square = F.col("communes") * F.least("band_dof", "class_dof")
    return factor_stats.select(
        "factor",
        "communes",
        "chi_square",
        (F.col("band_dof") * F.col("class_dof")).alias("dof"),
        F.sqrt(F.try_divide("chi_square", max_chi_square)).alias("cramers_v"),
    )


def band_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from housing class combinations to consumption bands.

    Rules require at least 1% support across all communes and at least 50% confidence.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    # Pre-aggregate communes into at most 1,728 cells to keep the cube and windows small.
    cells = assign_commune_bands(rows).groupBy("conso_ord", *FACTOR_ORDINALS).count()
    antecedent = F.concat_ws(
        ",",
        *[
            F.concat(F.lit(f"{factor}="), f"{factor}_ord")
            for factor in FACTOR_CLASS_COUNTS
        ],
    )
    rules = (
        cells.cube("conso_ord", *FACTOR_ORDINALS)
        .agg(F.sum("count").alias("n"))
        .filter(F.col("conso_ord").isNotNull())
        .select(antecedent.alias("combination"), "conso_ord", "n")
    )

    # The empty antecedent matches every commune, so its counts are the band totals.
    n = F.col("n")
    antecedent_count = F.col("matching")
    total = F.col("total")
    is_empty = F.col("combination") == ""
    baseline_count = F.sum(F.when(is_empty, n))
    return (
        rules.withColumn("total", baseline_count.over(Window.partitionBy()))
        .withColumn("in_band", baseline_count.over(Window.partitionBy("conso_ord")))
        .withColumn("matching", F.sum(n).over(Window.partitionBy("combination")))
        .filter(~is_empty & (100 * n >= total) & (2 * n >= antecedent_count))
        .select(
            "combination",
            "conso_ord",
            antecedent_count,
            n,
            (n / antecedent_count).alias("confidence"),
            (n / antecedent_count / (F.col("in_band") / total)).alias("lift"),
        )
    )


def typical_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten communes that best match each band's profile, with its full-match count."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    communes = assign_commune_bands(rows)
    profiles = compute_modal_classes(communes, ["conso_ord"]).select(
        "conso_ord", F.struct(*FACTOR_ORDINALS).alias("profile")
    )

    # Both broadcast tables have one row for each of the four bands.
    matches = sum(
        (F.col(name) == F.col("profile")[name]).cast("int") for name in FACTOR_ORDINALS
    )
    scored = communes.join(F.broadcast(profiles), "conso_ord").withColumn(
        "matches", matches
    )
    full_match_counts = scored.groupBy("conso_ord").agg(
        F.count_if(F.col("matches") == len(FACTOR_ORDINALS)).alias("full_matches")
    )
    rank_window = Window.partitionBy("conso_ord").orderBy(
        F.desc("matches"), F.desc("population"), "commune_code"
    )
    return (
        scored.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= TYPICAL_COMMUNES)
        .join(F.broadcast(full_match_counts), "conso_ord")
        .select(
            "conso_ord",
            "position",
            "commune_code",
            "matches",
            "population",
            "full_matches",
        )
    )


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption outliers among communes with the same housing and heating classes.

    The modified z-score uses the peer group's exact median and median absolute deviation (MAD),
    both of which are robust to outliers.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    peer_cols = ["housing_ord", "heating_ord"]
    communes = assign_commune_bands(rows).select("commune_code", *peer_cols, "conso")

    median_indices = F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    median = (F.get("picked", 0) + F.get("picked", 1)) / 2
    deviation = F.col("conso") - F.col("peer_median")

    # Both broadcast tables have one row for each of the 16 peer groups.
    medians = (
        values_at_positions(
            communes.withColumnRenamed("conso", "value"), peer_cols, median_indices
        )
        .select(*peer_cols, F.col("n").alias("peers"), median.alias("peer_median"))
        .checkpoint()
    )
    centred = communes.join(F.broadcast(medians), peer_cols).withColumn(
        "value", F.abs(deviation)
    )
    peer_mads = values_at_positions(centred, peer_cols, median_indices).select(
        *peer_cols, median.alias("peer_mad")
    )
    return (
        centred.join(F.broadcast(peer_mads), peer_cols)
        .select("commune_code", *peer_cols, "peers", "conso", "peer_median", "peer_mad")
        .withColumn("score", F.try_divide(MAD_SCALE * deviation, F.col("peer_mad")))
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
    )


def write_stratified_sample(
    communes: DataFrame, sample_dir: str, seed: int = 0
) -> DataFrame:
    """Write a 10% stratified sample to a new directory; return all communes with sampling weights.

    Communes are ranked within each stratum by a seeded hash of their code. Unlike ``sampleBy``,
    this gives an exact sample size and is deterministic across task retries and input orderings.
    """
    hashed = communes.withColumn("ticket", F.xxhash64(F.lit(seed), "commune_code"))
    ranked = with_running_count(
        hashed, ["conso_ord", "population_ord"], ["ticket", "commune_code"]
    )
    sample_size = F.ceil(F.col("n_total") / SAMPLE_RATE_DENOMINATOR)
    weighted = ranked.select(
        *communes.columns,
        (F.col("n_total") / sample_size).alias("weight"),
        (F.col("n_before") < sample_size).alias("sampled"),
    ).checkpoint()
    weighted.filter(F.col("sampled")).drop("sampled").write.parquet(sample_dir)
    return weighted


def stratified_commune_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a weighted 10% sample of communes, stratified by consumption and population band."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    weighted = write_stratified_sample(
        assign_commune_bands(rows), new_work_dir(spark, "commune-sample")
    )
    return weighted.select(
        "commune_code", "conso_ord", "population_ord", "conso", "weight", "sampled"
    )
