"""Nearest-neighbour search, clustering and anomaly detection on commune features."""

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.functions.moments import (
    Moments,
    compute_pairwise_moments,
    build_z_score_columns,
)
from wattlas.functions.skew import MAX_BROADCAST_LOOKUP_ROWS, salted_join
from wattlas.operators.bands import summarise_communes
from wattlas.operators.quality import build_audit_rules
from wattlas.schema import (
    BUILT_SHARES,
    FIELDS,
    MEASURES,
    SECTORS_WITH_PUBLISHED_AVERAGES,
    SECTOR_MEASURES,
    SECTORS,
    SURFACE_SHARES,
    is_complete,
)
from wattlas.sources.storage import ensure_checkpoint_dir

FEATURE_COLUMNS = ["housing", "heating", "size"]
N_NEIGHBOURS = 5
# Number of points on each side along the Z-order curve used to compute a point's search radius.
Z_ORDER_WINDOW = 10
# Shifts and masks that spread 21 bits over every third bit of a long.
BIT_INTERLEAVE_MASKS = [
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
]

N_CLUSTERS = 6
MAX_K_MEANS_ROUNDS = 100
# K-means has converged once at most this fraction of the communes would change cluster.
CONVERGENCE_THRESHOLD = 0.02

# Counts and MWh span orders of magnitude, so they are compared on a logarithmic scale.
LOG_SCALED_COLUMNS = [*SECTOR_MEASURES, "population"]
MEDIAN_DEVIATION_COLUMNS = [f"{prefix}_vs_own_median" for prefix in SECTORS]
# The log of a negative total is undefined, so treat it as 0.001 times the commune's median.
NEGATIVE_TOTAL_GAP = math.log(0.001)
# Groups of measures that are all 0 when they do not apply.
OPTIONAL_COLUMN_GROUPS = [
    *[
        [f"{p}_sites", f"{p}_total_mwh", f"{p}_avg_mwh"]
        for p in SECTORS_WITH_PUBLISHED_AVERAGES
    ],
    SURFACE_SHARES,
    BUILT_SHARES,
]
# Fraction of rows kept as inliers when refitting the anomaly model.
INLIER_FRACTION = 0.95
# Shares sum to 100, which makes the covariance singular. This regularisation keeps it invertible.
SHRINKAGE = 0.001


def distance_to(other: Column) -> Column:
    """Return the Euclidean distance from the row's ``FEATURE_COLUMNS`` to those in a struct."""
    diffs = [F.col(feature) - other[feature] for feature in FEATURE_COLUMNS]
    return F.sqrt(sum(diff * diff for diff in diffs))


def with_search_radius(points: DataFrame, diameter: float) -> DataFrame:
    """Add a ``radius`` that is guaranteed to contain each distinct point's nearest neighbours.

    The fifth-nearest distance within any subset of the other points is an upper bound. Points close
    on a Z-order curve are usually close in feature space, so a single sort gives a tight bound.
    """
    # Quantise each feature to 21 bits. Clamping rare z-scores beyond 8 only loosens their bound.
    bit_cols = [f"{feature}_bits" for feature in FEATURE_COLUMNS]
    quantised = [F.floor((F.col(feature) + 8) * 2**17) for feature in FEATURE_COLUMNS]
    clamped = [
        F.greatest(F.lit(0), F.least(value, F.lit(2**21 - 1))) for value in quantised
    ]
    encoded = points.withColumns(dict(zip(bit_cols, clamped)))
    for shift, mask in BIT_INTERLEAVE_MASKS:
        spread_bits = [
            F.shiftleft(c, shift).bitwiseOR(F.col(c)).bitwiseAND(mask) for c in bit_cols
        ]
        encoded = encoded.withColumns(dict(zip(bit_cols, spread_bits)))
    encoded = (
        encoded.withColumn(
            "z_order", sum(F.shiftleft(c, i) for i, c in enumerate(bit_cols))
        )
        .repartitionByRange("z_order", *FEATURE_COLUMNS)
        .select(*points.columns, "z_order", F.spark_partition_id().alias("slice"))
    )

    window = Window.partitionBy("slice").orderBy("z_order", *FEATURE_COLUMNS)
    window = window.rowsBetween(-Z_ORDER_WINDOW, Z_ORDER_WINDOW)
    distances = F.sort_array(F.transform("nearby", distance_to))
    # Index 0 is the point itself. With too few points, fall back to searching the whole space. The
    # epsilon stops rounding errors from excluding a point that lies exactly on the boundary.
    radius = F.coalesce(F.get(distances, N_NEIGHBOURS), F.lit(diameter)) + 1e-9
    return encoded.withColumn(
        "nearby", F.collect_list(F.struct(*FEATURE_COLUMNS)).over(window)
    ).select(*points.columns, radius.alias("radius"))


def find_nearest_communes(points: DataFrame) -> DataFrame:
    """Find each point's ``nearest`` communes among the ``residents`` within its ``radius``.

    Grid level g has cells of width 2^g. Each point queries the finest grid whose cells are at least
    as wide as its search diameter. A query therefore covers at most eight cells and returns a
    similar number of candidates in dense and sparse regions.

    Most grids are queried by only a few outliers. Those queries are broadcast to avoid shuffling
    the points. The remaining grids use a salted join, because dense cells are hot keys.
    """
    radius = F.col("radius")
    cell_width = F.pow(F.lit(2.0), "grid")
    points = points.withColumn("grid", F.ceil(F.log2(2 * radius))).checkpoint()

    cell_cols = [f"{feature}_cell" for feature in FEATURE_COLUMNS]
    queries = points.drop("residents")
    for feature, name in zip(FEATURE_COLUMNS, cell_cols):
        first, last = (
            F.floor((F.col(feature) + sign * radius) / cell_width) for sign in (-1, 1)
        )
        queries = queries.withColumn(name, F.explode(F.sequence(first, last)))

    def build_grid_index(grids: list[int]) -> DataFrame:
        return points.withColumn(
            "grid", F.explode(F.lit(grids).cast("array<long>"))
        ).select(
            "grid",
            *[
                F.floor(F.col(c) / cell_width).alias(name)
                for c, name in zip(FEATURE_COLUMNS, cell_cols)
            ],
            F.struct(*FEATURE_COLUMNS).alias("other"),
            "residents",
        )

    # Radii range from 1e-9 to the diameter, so at most about 50 grids are collected.
    grid_counts = sorted(
        points.groupBy("grid").count().collect(), key=lambda row: row["count"]
    )
    cumulative_cells = accumulate(
        2 ** len(FEATURE_COLUMNS) * row["count"] for row in grid_counts
    )
    n_broadcast = sum(
        n_cells <= MAX_BROADCAST_LOOKUP_ROWS for n_cells in cumulative_cells
    )
    broadcast_grids, shuffle_grids = (
        [row.grid for row in part]
        for part in (grid_counts[:n_broadcast], grid_counts[n_broadcast:])
    )

    is_broadcast = F.col("grid").isin(broadcast_grids)
    join_keys = ["grid", *cell_cols]
    candidates = build_grid_index(broadcast_grids).join(
        F.broadcast(queries.where(is_broadcast)), join_keys
    )
    if shuffle_grids:
        # Spark's size estimates ignore explode, so without the hint it might broadcast one side.
        shuffle_queries = queries.where(~is_broadcast).hint("merge")
        candidates = candidates.unionByName(
            salted_join(
                build_grid_index(shuffle_grids), shuffle_queries, join_keys, ["other"]
            )
        )

    distance_window = Window.partitionBy(*FEATURE_COLUMNS).orderBy(
        "distance", "commune_code"
    )
    return (
        candidates.withColumn("distance", distance_to(F.col("other")))
        .where(F.col("distance") <= radius)
        .select(*FEATURE_COLUMNS, "distance", F.inline("residents"))
        .withColumn("rank", F.row_number().over(distance_window))
        .where(F.col("rank") <= N_NEIGHBOURS + 1)
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.collect_list(F.struct("distance", "commune_code", "conso")).alias(
                "nearest"
            )
        )
    )


def similar_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commune's five nearest neighbours by housing, heating and size, for benchmarking.

    The search is exact and runs once per distinct feature vector.
    """
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    summary = (
        summarise_communes(rows)
        .withColumn("size", F.log1p(F.greatest("population", F.lit(0.0))))
        .select("commune_code", "conso", *FEATURE_COLUMNS)
        .checkpoint()
    )
    communes = summary.withColumns(build_z_score_columns(summary, FEATURE_COLUMNS))

    # Ties are broken by commune code, so only the first six communes at a point can be selected.
    tie_break_window = Window.partitionBy(*FEATURE_COLUMNS).orderBy("commune_code")
    points = (
        communes.withColumn("rank", F.row_number().over(tie_break_window))
        .where(F.col("rank") <= N_NEIGHBOURS + 1)
        .groupBy(*FEATURE_COLUMNS)
        .agg(F.collect_list(F.struct("commune_code", "conso")).alias("residents"))
    )
    # The absolute z-score of any of n values is at most sqrt(n).
    diameter = 2 * (len(FEATURE_COLUMNS) * summary.count()) ** 0.5
    nearest = find_nearest_communes(with_search_radius(points, diameter))

    candidates = F.filter(
        "nearest", lambda other: other["commune_code"] != F.col("commune_code")
    )
    neighbours = F.slice(F.sort_array(candidates), 1, N_NEIGHBOURS)
    return (
        salted_join(communes, nearest, FEATURE_COLUMNS, ["commune_code"])
        .select(
            "commune_code", "conso", F.posexplode(neighbours).alias("index", "similar")
        )
        .select(
            "commune_code",
            (F.col("index") + 1).alias("position"),
            "conso",
            F.col("similar.commune_code").alias("similar_code"),
            "similar.distance",
            F.col("similar.conso").alias("similar_conso"),
        )
    )


def k_means(points: DataFrame, feature_cols: list[str], k: int) -> DataFrame:
    """Assign communes to k clusters, adding ``type_ord`` and the ``distance`` to the centroid.

    Lloyd's algorithm and k-means++ seeding run in one loop: each iteration updates the centroids
    and, while there are fewer than k, seeds a new one at a distant point. Unlike ``pyspark.ml``'s
    KMeans, this never returns an empty cluster and does not depend on how the rows are partitioned.
    Clusters are numbered by their mean on the first feature.
    """

    def squared_distance(centroid: Column) -> Column:
        diffs = [
            F.col(feature) - F.get(centroid, i)
            for i, feature in enumerate(feature_cols)
        ]
        return sum(diff * diff for diff in diffs)

    sq_distances = {
        "squares": F.transform("centres", squared_distance),
        "last_squares": F.transform("last_centres", squared_distance),
    }
    cluster, prev_cluster = (
        F.array_position(name, F.array_min(name)) - 1 for name in sq_distances
    )

    # Weighted sampling: the max key picks a point with probability proportional to distance^2.
    uniform = (F.pmod(F.xxhash64("commune_code"), F.lit(2**40)) + 0.5) / 2**40
    sample_key = F.array_min("squares") / -F.log(uniform)
    assignment = [
        cluster.alias("group"),
        (cluster != prev_cluster).alias("moved"),
        sample_key.alias("bid"),
    ]
    agg_exprs = [
        F.count("*").alias("communes"),
        F.count_if("moved").alias("moved"),
        F.array(*[F.avg(c) for c in feature_cols]).alias("mean"),
        F.greatest(*[F.min(c) < F.max(c) for c in feature_cols]).alias("divisible"),
        F.max("bid").alias("bid"),
        F.array(*[F.max_by(c, "bid") for c in feature_cols]).alias("bidder"),
    ]

    # Unless one was just seeded, the centroids are the means of the previous iteration's clusters.
    centroids = [[0.0] * len(feature_cols)]
    is_seeding = True
    centroid_cols = dict.fromkeys(["centres", "last_centres"], F.lit(centroids))
    for _ in range(MAX_K_MEANS_ROUNDS):
        distances = points.withColumns(centroid_cols).withColumns(sq_distances)
        clusters = (
            distances.select(*feature_cols, *assignment)
            .groupBy("group")
            .agg(*agg_exprs)
            .collect()
        )
        n_reassigned = sum(c.moved for c in clusters)
        n_total = sum(c.communes for c in clusters)
        if n_total == 0 or (
            not is_seeding and n_reassigned <= CONVERGENCE_THRESHOLD * n_total
        ):
            break

        means = {c.group: c.mean for c in clusters}
        centroids = [means.get(cluster_id) for cluster_id in range(k)]
        seed_candidates = [(c.bid, c.bidder) for c in clusters if c.divisible]
        is_seeding = None in centroids and len(seed_candidates) > 0
        if is_seeding:
            _, centroids[centroids.index(None)] = max(seed_candidates)
        centroid_cols = {
            "centres": F.lit(centroids),
            "last_centres": centroid_cols["centres"],
        }
    else:
        raise RuntimeError(
            f"The groups have not settled after {MAX_K_MEANS_ROUNDS} rounds."
        )

    sorted_centroids = F.sort_array(F.array_compact("centres"))
    type_ord = F.array_position(sorted_centroids, F.col("centres")[prev_cluster]) - 1
    distance = F.sqrt(F.col("squares")[prev_cluster])
    return distances.select(
        *points.columns,
        type_ord.cast("int").alias("type_ord"),
        distance.alias("distance"),
    )


def commune_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into six types by consumption, housing, heating and size.

    Types are numbered by ascending mean consumption.
    """
    ensure_checkpoint_dir(spark)
    feature_cols = ["conso", *FEATURE_COLUMNS]
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    summary = (
        summarise_communes(rows)
        .withColumn("size", F.log1p(F.greatest("population", F.lit(0.0))))
        .select("commune_code", *feature_cols)
        .checkpoint()
    )
    points = summary.withColumns(build_z_score_columns(summary, feature_cols))
    return k_means(points, feature_cols, N_CLUSTERS).select(
        "commune_code", "type_ord", "distance"
    )


def score_mahalanobis(columns: list[str], moments: Moments) -> Column:
    """Score ``columns`` against a multivariate Gaussian model, ignoring missing values.

    Returns a struct with the ``score``, the index of the ``suspect`` column (the one with the
    largest standardised residual), and its ``expected`` value given the other columns.
    """
    mean = moments.mean
    stddev = np.sqrt(np.diag(moments.covariance))
    stddev[stddev == 0] = 1
    correlation = moments.covariance / np.outer(stddev, stddev) + SHRINKAGE * np.eye(
        len(mean)
    )

    @F.pandas_udf("score double, suspect int, expected double")
    def score_batch(measures: pd.DataFrame) -> pd.DataFrame:
        z_scores = (measures.to_numpy(dtype=float) - mean) / stddev
        is_present = ~np.isnan(z_scores)
        presence_bitmask = is_present @ (1 << np.arange(len(mean)))
        result = np.full((len(z_scores), 3), np.nan)
        for row_indices in measures.groupby(presence_bitmask).indices.values():
            col_indices = np.flatnonzero(is_present[row_indices[0]])
            if len(col_indices) == 0:
                continue
            z = z_scores[np.ix_(row_indices, col_indices)]
            precision = np.linalg.inv(correlation[np.ix_(col_indices, col_indices)])
            # Dividing this by the precision diagonal gives each value's residual given the others.
            weighted_z = z @ precision
            max_residual_idx = np.abs(weighted_z / np.sqrt(np.diag(precision))).argmax(
                axis=1
            )
            expected_z = (z - weighted_z / np.diag(precision))[
                np.arange(len(z)), max_residual_idx
            ]
            suspect_idx = col_indices[max_residual_idx]
            result[row_indices, 0] = np.sqrt((weighted_z * z).mean(axis=1))
            result[row_indices, 1] = suspect_idx
            result[row_indices, 2] = (
                mean[suspect_idx] + expected_z * stddev[suspect_idx]
            )
        return pd.DataFrame(result, columns=["score", "suspect", "expected"])

    return score_batch(F.struct(*columns))


def build_anomaly_features(rows: DataFrame) -> DataFrame:
    """Return the distinct versions of each commune and year, scaled for a Gaussian model.

    Each ``<sector>_vs_own_median`` compares the sector's MWh per site with the commune's median
    across years. Without it, a total that is off by 10x would look like a large factory.
    """
    keys = ["commune_code", "year"]
    breaks_rule = is_complete() & F.exists(
        F.array(*build_audit_rules().values()), lambda failed: failed
    )
    versions = (
        rows.dropna(subset=keys)
        .replace(float("nan"), None)
        .groupBy(*keys, *MEASURES)
        .agg(F.count("*").alias("n_rows"), F.bool_or(breaks_rule).alias("breaks_rule"))
        .checkpoint()
    )

    mwh_per_site = {
        name: F.try_divide(f"{prefix}_total_mwh", f"{prefix}_sites")
        for name, prefix in zip(MEDIAN_DEVIATION_COLUMNS, SECTORS)
    }
    medians = (
        versions.groupBy(*keys)
        .agg(*[F.avg(F.log(value)).alias(name) for name, value in mwh_per_site.items()])
        .groupBy("commune_code")
        .agg(*[F.median(name).alias(name) for name in mwh_per_site])
    )
    median_deviations = {
        name: F.when(value < 0, NEGATIVE_TOTAL_GAP).otherwise(
            F.log(value) - F.col(name)
        )
        for name, value in mwh_per_site.items()
    }
    features = salted_join(versions, medians, ["commune_code"], ["year", *MEASURES])
    features = features.withColumns(median_deviations).fillna(
        0, MEDIAN_DEVIATION_COLUMNS
    )

    scaled = {
        name: F.asinh(name) if name in LOG_SCALED_COLUMNS else F.col(name)
        for name in MEASURES
    }
    for group_cols in OPTIONAL_COLUMN_GROUPS:
        is_applicable = F.array(*group_cols) != F.array_repeat(
            F.lit(0.0), len(group_cols)
        )
        scaled.update(
            {name: F.when(is_applicable, scaled[name]) for name in group_cols}
        )
    return features.withColumns(scaled)


def unusual_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each commune and year.

    This finds errors that the audit misses (``breaks_rule`` is false), such as a population that
    is inconsistent with the number of homes. The score is the Mahalanobis distance normalised for
    the number of measures: about 1 for a typical row. The model is fitted twice, the second time
    without outliers, so that errors do not mask each other. Each score comes with the column most
    likely to be wrong. For a restated year, every version is scored and the highest is reported.
    All of a row's non-null measures are used, even if no row in the table is complete.
    """
    ensure_checkpoint_dir(spark)
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    features = build_anomaly_features(rows).checkpoint()

    columns = MEASURES + MEDIAN_DEVIATION_COLUMNS
    initial_score = score_mahalanobis(
        columns, compute_pairwise_moments(features, columns)
    )["score"]
    scored = features.withColumn("score", initial_score).checkpoint()
    threshold = scored.agg(F.percentile_approx("score", INLIER_FRACTION)).first()[0]
    inlier_moments = compute_pairwise_moments(
        scored.where(F.col("score") <= threshold), columns
    )

    suspect_column = F.lit(columns)[F.col("verdict.suspect")]

    def inverse_transform(value: Column) -> Column:
        return (
            F.when(suspect_column.isin(LOG_SCALED_COLUMNS), F.sinh(value))
            .when(suspect_column.isin(MEDIAN_DEVIATION_COLUMNS), F.exp(value))
            .otherwise(value)
        )

    findings = features.withColumn(
        "verdict", score_mahalanobis(columns, inlier_moments)
    ).withColumn(
        "finding",
        F.struct(
            "verdict.score",
            suspect_column.alias("suspect_column"),
            inverse_transform(F.array(*columns)[F.col("verdict.suspect")]).alias(
                "observed"
            ),
            inverse_transform(F.col("verdict.expected")).alias("expected"),
        ),
    )
    return (
        findings.groupBy("commune_code", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("finding").alias("worst"),
            F.bool_or("breaks_rule").alias("breaks_rule"),
        )
        .select("commune_code", "year", "n_rows", "worst.*", "breaks_rule")
    )
