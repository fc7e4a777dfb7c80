"""Correlation, regression and machine learning models of residential consumption.

The linear jobs aggregate the data into a covariance matrix on the cluster. Only that matrix,
whose size is independent of the row count, is solved on the driver.
"""

import itertools
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.moments import (
    Moments,
    compute_column_moments,
    build_z_score_columns,
)
from wattlas.functions.ranking import with_running_count
from wattlas.functions.skew import salted_join
from wattlas.operators.bands import assign_commune_bands, summarise_communes
from wattlas.schema import BUILT_SHARES, CENSUS_MEASURES, FIELDS, SURFACE_SHARES
from wattlas.sources.storage import ensure_checkpoint_dir

# Regression terms per housing factor. The middle surface and age classes are the reference levels.
FACTOR_TERMS = {
    "housing": ["housing"],
    "heating": ["heating"],
    "population": ["log_population"],
    "surface": ["surface_small", "surface_large"],
    "age": ["age_old", "age_recent"],
}
TERMS = [term for terms in FACTOR_TERMS.values() for term in terms]

N_COMPONENTS = 3
HOLDOUT_CODE_SUFFIXES = ["0", "5"]
# Pseudo-count of zero-residual rows that shrinks each location's target encoding towards 0.
TARGET_ENCODING_SMOOTHING = 3
MAX_FIT_ITERATIONS = 1000

EXPLANATION_SCHEMA = (
    "commune_code string, column_name string, value double, contribution double, "
    "baseline double, predicted double, conso double"
)


def log_transform(name: str) -> Column:
    """Apply ``log1p`` to a heavy-tailed column, clipping negative values to 0."""
    return F.log1p(F.greatest(name, F.lit(0.0)))


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate residential consumption per site with each census measure (Pearson and Spearman).

    Ranks are exact, and ties get their average rank. Only the consumption rank is joined back to
    the rows. Measures are ranked over their distinct values, each with its row count and sum of
    consumption ranks. Aggregates that need no measure rank are computed before the unpivot.
    """
    ensure_checkpoint_dir(spark)
    df = (
        spark.read.parquet(f"{data_dir}/commune_year.parquet")
        .dropna(subset=FIELDS)
        .filter(F.col("res_sites") != 0)
        .select(F.col("res_avg_mwh").alias("conso"), *CENSUS_MEASURES)
        .withColumn("salt", F.spark_partition_id())
        .checkpoint()
    )

    # Ranks and values are both centred on 0, so each correlation reduces to a ratio of sums.
    z_scores = build_z_score_columns(df, ["conso", *CENSUS_MEASURES])
    n, *pearson_coefficients = df.agg(
        F.count("*"),
        *[F.avg(z_scores[name] * z_scores["conso"]) for name in CENSUS_MEASURES],
    ).first()

    count = F.col("count")
    centred_rank = F.col("n_before") + (count - F.col("n_total")) / 2
    # Ranking reads its input twice, so checkpoint the value counts to avoid aggregating twice.
    conso_counts_df = (
        df.groupBy("conso")
        .agg(F.count("*").alias("count"), F.collect_set("salt").alias("salts"))
        .checkpoint()
    )
    # Sum of squared centred ranks, (n³ - Σ count³) / 12, rearranged to avoid catastrophic cancellation.
    sum_squares_expr = F.sum(count.cast("double") * (n - count) * (n + count)) / 12
    conso_rank_sum_squares = conso_counts_df.agg(sum_squares_expr).first()[0]
    # Replicate each rank for every input partition containing its value, to split hot join keys.
    conso_ranks_df = with_running_count(
        conso_counts_df, [], ["conso"], weight="count"
    ).select(
        "conso", F.explode("salts").alias("salt"), centred_rank.alias("conso_rank")
    )
    # Preserve the input partitioning so census values repeated across a commune's years are
    # combined map-side before the shuffle. Each task holds only its own partition's ranks.
    n_salts = max(df.rdd.getNumPartitions(), 1)
    measure_counts_df = (
        df.repartitionById(n_salts, "salt")
        .join(
            conso_ranks_df.repartitionById(n_salts, "salt").hint("shuffle_hash"),
            ["conso", "salt"],
        )
        .select(
            "conso_rank",
            F.posexplode(F.array(*CENSUS_MEASURES)).alias("position", "value"),
        )
        .groupBy("position", "value")
        .agg(F.count("*").alias("count"), F.sum("conso_rank").alias("conso_ranks"))
        .checkpoint()
    )

    # The denominator is 0 if and only if either column is constant.
    spearman_denominator = F.sqrt(
        F.sum(count * centred_rank * centred_rank) * F.lit(conso_rank_sum_squares)
    )
    pearson = F.lit(pearson_coefficients).cast("array<double>")[F.col("position")]
    correlations_df = (
        with_running_count(measure_counts_df, ["position"], ["value"], weight="count")
        .groupBy("position")
        .agg(
            F.sum(count).alias("n"),
            F.when(spearman_denominator > 0, pearson).alias("pearson"),
            F.try_divide(
                F.sum(centred_rank * F.col("conso_ranks")), spearman_denominator
            ).alias("spearman"),
        )
    )
    measure_names_df = spark.range(1).select(
        F.posexplode(F.lit(CENSUS_MEASURES)).alias("position", "column_name")
    )
    return (
        measure_names_df.join(correlations_df, "position", "left")
        .fillna({"n": 0})
        .drop("position")
    )


def compute_regression_moments(summary_df: DataFrame) -> Moments:
    """Compute a commune summary's moments for the regression ``TERMS``, with consumption last."""
    ensure_checkpoint_dir(summary_df.sparkSession)
    terms_df = summary_df.withColumns(
        {
            "log_population": log_transform("population"),
            "surface_small": (F.col("surface_ord") == 0).cast("double"),
            "surface_large": (F.col("surface_ord") == 2).cast("double"),
            "age_old": (F.col("age_ord") == 0).cast("double"),
            "age_recent": (F.col("age_ord") == 2).cast("double"),
        }
    )
    columns = [*TERMS, "conso"]
    return compute_column_moments(terms_df.select(*columns).checkpoint(), columns)


def fit_least_squares(
    covariance: np.ndarray, terms: list[str]
) -> tuple[np.ndarray, float | None]:
    """Regress consumption on ``terms`` and return the slopes for all ``TERMS`` and the R².

    Constant and unused terms get a slope of 0, and collinear terms share their effect.
    """
    stddevs = np.sqrt(np.diag(covariance))
    term_indices = [
        i for i, term in enumerate(TERMS) if term in terms and stddevs[i] > 0
    ]
    scale = stddevs[term_indices]
    correlation = covariance[np.ix_(term_indices, term_indices)] / np.outer(
        scale, scale
    )
    scaled_slopes, *_ = np.linalg.lstsq(
        correlation, covariance[term_indices, -1] / scale, rcond=1e-12
    )
    slopes = np.zeros(len(TERMS))
    slopes[term_indices] = scaled_slopes / scale
    variance = covariance[-1, -1]
    return slopes, (
        float(slopes @ covariance[:-1, -1] / variance) if variance > 0 else None
    )


def consumption_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each housing factor's effect in MWh per site, controlling for the other factors."""
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    n_communes, mean, covariance = compute_regression_moments(summarise_communes(df))
    slopes, r_squared = fit_least_squares(covariance, TERMS)
    coefficients = {
        "intercept": mean[-1] - slopes @ mean[:-1],
        **dict(zip(TERMS, slopes)),
    }
    result_rows = [
        (term, float(value), n_communes, r_squared)
        for term, value in coefficients.items()
    ]
    schema = "term string, coefficient double, communes bigint, r_squared double"
    return spark.createDataFrame(result_rows if n_communes else [], schema)


def factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the regression R² across the five correlated housing factors.

    A factor's importance is its Shapley value: its marginal gain in R², averaged over all
    permutations of the factors. All 32 sub-models are fitted from one covariance matrix.
    """
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    covariance = compute_regression_moments(summarise_communes(df)).covariance
    schema = "factor string, importance double, share_pct double"
    if covariance[-1, -1] == 0:
        return spark.createDataFrame([], schema)

    r_squared = {}
    for size in range(len(FACTOR_TERMS) + 1):
        for factors in itertools.combinations(FACTOR_TERMS, size):
            terms = [term for factor in factors for term in FACTOR_TERMS[factor]]
            _, r_squared[frozenset(factors)] = fit_least_squares(covariance, terms)

    importance = dict.fromkeys(FACTOR_TERMS, 0.0)
    for order in itertools.permutations(FACTOR_TERMS):
        for i, factor in enumerate(order):
            gain = (
                r_squared[frozenset(order[: i + 1])] - r_squared[frozenset(order[:i])]
            )
            importance[factor] += max(gain, 0.0) / math.factorial(len(order))

    total = sum(importance.values())
    result_rows = [
        (factor, value, 100 * value / total if total > 1e-12 else None)
        for factor, value in importance.items()
    ]
    return spark.createDataFrame(result_rows, schema)


def housing_stock_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the 13 surface and construction period shares.

    Rows whose shares are all 0 have no census data and are excluded. Each component's sign is
    chosen so that its largest-magnitude loading is positive.
    """
    share_cols = SURFACE_SHARES + BUILT_SHARES
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    census_df = df.filter((F.least(*share_cols) != 0) | (F.greatest(*share_cols) != 0))
    n, _, covariance = compute_column_moments(census_df, share_cols)

    loadings = []
    if n >= 2:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance * n / (n - 1))
        total_variance = float(eigenvalues.sum())
        for component in range(1, N_COMPONENTS + 1):
            variance, eigenvector = (
                float(eigenvalues[-component]),
                eigenvectors[:, -component],
            )
            eigenvector = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
            explained_pct = 100 * variance / total_variance if total_variance else None
            loadings += [
                (component, name, loading, variance, explained_pct)
                for name, loading in zip(share_cols, eigenvector.tolist())
            ]
    return spark.createDataFrame(
        loadings,
        "component int, column_name string, loading double, component_variance double, "
        "explained_pct double",
    )


def with_feature_vector(
    table: DataFrame, target: Column, numeric_cols: list[str]
) -> DataFrame:
    """Add a standardised ``features`` vector of numeric columns and target-encoded locations.

    Training rows are those with a non-null ``target``. Each region and department is encoded as
    the smoothed mean residual of a linear fit over its training rows. The encoding is
    leave-one-out to prevent target leakage. Encodings are joined to the rows, so every location
    gets its own without the model growing with the number of locations.
    """
    table = table.withColumn("target", target.cast("double"))
    train_df = table.dropna(subset="target")
    z_scores = build_z_score_columns(train_df, numeric_cols)
    moments = compute_column_moments(
        train_df.withColumns(z_scores), [*numeric_cols, "target"]
    )
    ridge_penalty = np.eye(len(numeric_cols)) / moments.n
    slopes = np.linalg.solve(
        moments.covariance[:-1, :-1] + ridge_penalty, moments.covariance[:-1, -1]
    )
    fitted = sum(
        z_score * slope for z_score, slope in zip(z_scores.values(), slopes.tolist())
    )
    table = table.withColumn(
        "residual", F.col("target") - float(moments.mean[-1]) - fitted
    )

    residual = F.col("residual")
    for location_col in "region_code", "department":
        residual_totals_df = (
            table.groupBy(location_col)
            .agg(
                F.coalesce(F.sum(residual), F.lit(0.0)).alias("sum"),
                F.count(residual).alias("n"),
            )
            .checkpoint()
        )
        n_others = F.col("n") - residual.isNotNull().cast("int")
        effect = (F.col("sum") - F.coalesce(residual, F.lit(0.0))) / (
            n_others + TARGET_ENCODING_SMOOTHING
        )
        table = (
            salted_join(
                table,
                residual_totals_df,
                [location_col],
                table.columns,
                lookup_rows=residual_totals_df.count(),
            )
            .withColumns(
                {f"{location_col}_effect": effect, "residual": residual - effect}
            )
            .drop("sum", "n")
        )

    effect_cols = ["region_code_effect", "department_effect"]
    z_scores |= build_z_score_columns(table.dropna(subset="target"), effect_cols)
    return table.withColumn(
        "features", array_to_vector(F.array(*z_scores.values()))
    ).checkpoint()


def predict_consumption_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the consumption band of holdout communes from census and location features.

    Communes whose code ends in 0 or 5 form the holdout set. A multinomial logistic regression is
    trained on the rest, with regularisation inversely proportional to the training set size.
    Raises ``RuntimeError`` if the fit does not converge.
    """
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    labels_df = assign_commune_bands(df).select("commune_code", "conso_ord")
    latest_location = F.max(F.struct("year", "department", "region_code"))
    communes_df = (
        df.withColumn("population", log_transform("population"))
        .groupBy("commune_code")
        .agg(
            *[F.avg(name).alias(name) for name in CENSUS_MEASURES],
            latest_location["department"].alias("department"),
            latest_location["region_code"].alias("region_code"),
        )
        .join(labels_df, "commune_code")
        .checkpoint()
    )

    is_holdout = F.substring("commune_code", -1, 1).isin(HOLDOUT_CODE_SUFFIXES)
    n_train = communes_df.filter(~is_holdout).count()
    if n_train == 0:
        return spark.createDataFrame(
            [],
            "commune_code string, conso_ord int, predicted_ord int, probability double",
        )

    features_df = with_feature_vector(
        communes_df, F.when(~is_holdout, F.col("conso_ord")), CENSUS_MEASURES
    )
    model = LogisticRegression(
        labelCol="conso_ord",
        family="multinomial",
        regParam=1 / n_train,
        standardization=False,
        maxIter=MAX_FIT_ITERATIONS,
    ).fit(features_df.filter(~is_holdout))
    if model.summary.totalIterations >= MAX_FIT_ITERATIONS:
        raise RuntimeError(
            f"The fit has not converged after {MAX_FIT_ITERATIONS} iterations."
        )
    return model.transform(features_df.filter(is_holdout)).select(
        "commune_code",
        "conso_ord",
        F.col("prediction").cast("int").alias("predicted_ord"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )


def impute_heating_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the electric heating rate for otherwise complete rows so they can be retained.

    The rate is stable over time, so the commune's mean from its other rows is used if available.
    Otherwise a ridge regression predicts it from consumption, census and location features. Rates
    of holdout communes (codes ending in 0 or 5) are masked from both methods and returned as
    ``actual`` for evaluation.
    """
    ensure_checkpoint_dir(spark)
    numeric_cols = [*CENSUS_MEASURES[:-1], "year", "res_avg_mwh", "unserved"]
    is_holdout = F.substring("commune_code", -1, 1).isin(HOLDOUT_CODE_SUFFIXES)
    actual = F.nanvl("electric_heating_pct", F.lit(None))
    df = (
        spark.read.parquet(f"{data_dir}/commune_year.parquet")
        .dropna(subset=FIELDS[:-1])
        .withColumns(
            {
                "population": log_transform("population"),
                "res_avg_mwh": log_transform("res_avg_mwh"),
                "unserved": (F.col("res_sites") == 0).cast("double"),
                "actual": actual,
                "known": F.when(~is_holdout, actual),
            }
        )
        .select(
            "commune_code",
            "department",
            "region_code",
            *numeric_cols,
            "actual",
            "known",
        )
        .withColumn("salt", F.spark_partition_id())
        .checkpoint()
    )

    is_known = F.col("known").isNotNull()
    if df.filter(is_known).isEmpty():
        null_estimate = F.lit(None).cast("double")
        return df.select(
            "commune_code", "year", "actual", null_estimate.alias("estimate")
        )

    features_df = with_feature_vector(df, F.col("known"), numeric_cols)
    model = LinearRegression(
        labelCol="known", regParam=0.01, standardization=False, solver="normal"
    ).fit(features_df.filter(is_known))
    # Replicate each rate for every input partition containing its commune, to split hot join keys.
    commune_rates_df = (
        df.groupBy("commune_code")
        .agg(F.avg("known").alias("own_rate"), F.collect_set("salt").alias("salts"))
        .select("commune_code", "own_rate", F.explode("salts").alias("salt"))
    )
    estimate = F.greatest(
        F.lit(0.0), F.least(F.coalesce("own_rate", "prediction"), F.lit(100.0))
    )
    return (
        model.transform(features_df.filter(~is_known))
        .join(commune_rates_df, ["commune_code", "salt"])
        .select("commune_code", "year", "actual", estimate.alias("estimate"))
    )


def fit_quadratic(
    examples: DataFrame, n_features: int, n: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit ``conso = c + b·z + z·Qz`` on the array column ``z``; return c, b and a symmetric Q."""
    products = F.transform(
        "z",
        lambda left, i: F.transform(
            F.slice("z", i + 1, n_features), lambda right: left * right
        ),
    )
    features = array_to_vector(F.concat("z", F.flatten(products)))
    n_terms = n_features * (n_features + 3) // 2
    # The ridge penalty only matters when there are few communes relative to the number of terms.
    model = LinearRegression(
        labelCol="conso", regParam=n_terms / n, solver="normal"
    ).fit(examples.select("conso", features.alias("features")))
    coefficients = model.coefficients.toArray()
    upper_triangle = np.zeros((n_features, n_features))
    upper_triangle[np.triu_indices(n_features)] = coefficients[n_features:]
    return (
        model.intercept,
        coefficients[:n_features],
        (upper_triangle + upper_triangle.T) / 2,
    )


def explain_commune_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each commune's predicted MWh per site to the census measures.

    The model has linear, squared and pairwise interaction terms, so electric heating can have a
    larger effect where homes are large. ``contribution`` is the measure's exact Shapley value,
    with all communes as the background set. For z-scores z with covariance S, it is
    ``b[i] z[i] + z[i] (Qz)[i] - (QS)[i, i]``, which splits each interaction equally.

    Returns 17 rows per commune; ``baseline`` plus their contributions equals ``predicted``.
    """
    ensure_checkpoint_dir(spark)
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    communes_df = (
        df.filter(F.col("res_sites") != 0)
        .groupBy("commune_code")
        .agg(
            F.avg("res_avg_mwh").alias("conso"),
            *[F.avg(c).alias(c) for c in CENSUS_MEASURES],
        )
        .withColumn("log_population", log_transform("population"))
        .checkpoint()
    )

    feature_cols = ["log_population", *CENSUS_MEASURES[1:]]
    n, mean, covariance = compute_column_moments(communes_df, feature_cols)
    if n == 0:
        return spark.createDataFrame([], EXPLANATION_SCHEMA)
    stddevs = np.sqrt(np.diag(covariance))
    scale = np.divide(1, stddevs, out=np.zeros(len(feature_cols)), where=stddevs > 0)
    z_scores = [
        (F.col(c) - m) * s
        for c, m, s in zip(feature_cols, mean.tolist(), scale.tolist())
    ]
    features_df = communes_df.withColumn("z", F.array(*z_scores))

    intercept, linear, quadratic = fit_quadratic(features_df, len(feature_cols), n)
    expected_quadratic = np.diag(quadratic @ (covariance * np.outer(scale, scale)))
    baseline = F.lit(float(intercept + expected_quadratic.sum()))

    def compute_shapley_value(z_score: Column, i: Column) -> Column:
        interactions = F.zip_with("z", F.lit(quadratic.tolist())[i], lambda z, q: z * q)
        slope = F.aggregate(
            interactions, F.lit(linear.tolist())[i], lambda acc, x: acc + x
        )
        return z_score * slope - F.lit(expected_quadratic.tolist())[i]

    return (
        features_df.withColumn("contributions", F.transform("z", compute_shapley_value))
        .withColumn(
            "predicted", F.aggregate("contributions", baseline, lambda acc, x: acc + x)
        )
        .select("*", F.posexplode("contributions").alias("position", "contribution"))
        .select(
            "commune_code",
            F.lit(CENSUS_MEASURES)[F.col("position")].alias("column_name"),
            F.array(*CENSUS_MEASURES)[F.col("position")].alias("value"),
            "contribution",
            baseline.alias("baseline"),
            "predicted",
            "conso",
        )
    )
