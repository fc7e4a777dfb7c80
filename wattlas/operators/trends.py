"""Residential consumption per site over time: gap filling, trends, year effects and forecasts.

Every job first averages the rows per commune and year. Per-commune windows and arrays are
therefore bounded by the number of distinct years, however many duplicate rows a commune has.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.schema import FIELDS, MAX_YEARS
from wattlas.sources.storage import ensure_checkpoint_dir

# Candidate decay factors (a year's weight relative to the next year). A backtest selects one.
DECAYS = [0.1, 0.2, 0.3, 0.5, 0.7, 0.9]
# Forecast inputs are clipped to within this fraction of the commune's median.
CLIPPING_THRESHOLD = 0.15


def yearly_consumption(rows: DataFrame) -> DataFrame:
    """Return each commune's mean residential MWh per site for every year in which it had sites."""
    return (
        rows.dropna(subset=FIELDS)
        .where(F.col("res_sites") != 0)
        .groupBy("commune_code", "year")
        .agg(F.avg("res_avg_mwh").alias("conso"))
    )


def get_distinct_years(yearly: DataFrame) -> list[int]:
    """Return the sorted distinct years, raising ValueError if there are more than ``MAX_YEARS``."""
    years = sorted(
        year for (year,) in yearly.select("year").distinct().take(MAX_YEARS + 1)
    )
    if len(years) > MAX_YEARS:
        raise ValueError(f"The rows have more than {MAX_YEARS} different years.")
    return years


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each commune's time series by linear interpolation, without extrapolating.

    Only years observed for at least one commune are filled, so a mistyped year such as 20140 does
    not generate thousands of rows.
    """
    ensure_checkpoint_dir(spark)
    observed = yearly_consumption(
        spark.read.parquet(f"{data_dir}/commune_year.parquet")
    )
    observed = observed.checkpoint()
    all_years = F.lit(get_distinct_years(observed)).cast("array<int>")

    year_window = Window.partitionBy("commune_code").orderBy("year")
    intervals = observed.select(
        "commune_code",
        "conso",
        F.col("year").cast("long").alias("start"),
        F.lead("year").over(year_window).alias("end"),
        (F.lead("conso").over(year_window) - F.col("conso")).alias("rise"),
        all_years.alias("calendar"),
    )

    year = F.col("year")
    start = F.col("start")
    end = F.col("end")
    interval_years = F.filter(
        "calendar", lambda y: (y == start) | ((y > start) & (y < end))
    )
    is_filled = year != start
    delta = F.when(is_filled, F.col("rise") * (year - start) / (end - start)).otherwise(
        0
    )
    return intervals.withColumn("year", F.explode(interval_years)).select(
        "commune_code",
        year,
        (F.col("conso") + delta).alias("conso"),
        is_filled.alias("filled"),
    )


def commune_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's least-squares slope per year and its latest year-over-year ratio."""
    yearly = yearly_consumption(spark.read.parquet(f"{data_dir}/commune_year.parquet"))
    year_window = Window.partitionBy("commune_code").orderBy("year")
    is_consecutive = F.lag("year").over(year_window) + 1 == F.col("year")
    yoy_ratio = F.when(
        is_consecutive, F.try_divide("conso", F.lag("conso").over(year_window))
    )
    return (
        yearly.withColumn("ratio", yoy_ratio)
        .groupBy("commune_code")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("conso", "year").alias("slope"),
            F.max_by("ratio", "year").alias("last_ratio"),
        )
    )


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate year fixed effects per department, controlling for which communes report each year.

    The model is ``log(conso) = commune effect + year effect``, fitted by least squares. Demeaning
    each commune's values eliminates the commune effects. This leaves one normal equation per
    year, whose coefficients are aggregated in Spark, so the fit is exact and needs no iteration.
    """

    def fit_department(terms: pd.DataFrame) -> pd.DataFrame:
        years = terms[terms["year"] == terms["other_year"]].sort_values("year")
        overlap = terms.pivot(index="year", columns="other_year", values="overlap")
        overlap = overlap.fillna(0).to_numpy()

        # Effects are identifiable only for years connected to the first year by shared communes.
        is_connected = np.arange(len(years)) == 0
        for _ in range(len(years)):
            is_connected = overlap @ is_connected > 0
        unknowns = np.flatnonzero(is_connected)[1:]

        coefficients = (np.diag(years["communes"]) - overlap)[
            np.ix_(unknowns, unknowns)
        ]
        effects = np.where(is_connected, 0.0, np.nan)
        effects[unknowns] = np.linalg.solve(
            coefficients, years["deviation"].to_numpy()[unknowns]
        )
        return years[["department", "year", "communes"]].assign(
            year_factor=np.exp(effects)
        )

    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    commune_window = Window.partitionBy("department", "commune_code")
    observations = (
        rows.where((F.col("res_sites") != 0) & (F.col("res_avg_mwh") > 0))
        .groupBy("department", "commune_code", "year")
        .agg(F.log(F.avg("res_avg_mwh")).alias("value"))
        .select(
            "department",
            "year",
            (F.col("value") - F.avg("value").over(commune_window)).alias("deviation"),
            F.sort_array(F.collect_list("year").over(commune_window)).alias("reported"),
        )
    )

    # Communes with the same reporting years contribute the same terms, so pre-aggregate them.
    terms = (
        observations.groupBy("department", "year", "reported")
        .agg(F.count("*").alias("communes"), F.sum("deviation").alias("deviation"))
        .withColumn("other_year", F.explode("reported"))
        .groupBy("department", "year", "other_year")
        .agg(
            F.sum("communes").alias("communes"),
            F.sum("deviation").alias("deviation"),
            F.sum(F.col("communes") / F.size("reported")).alias("overlap"),
        )
    )
    return terms.groupBy("department").applyInPandas(
        fit_department,
        "department string, year int, communes bigint, year_factor double",
    )


def compute_smoothed_levels(history: DataFrame, decays: list[float]) -> DataFrame:
    """Return each commune's ``levels``: one exponentially weighted mean of ``level`` per decay.

    Values are first clipped to a range around the commune's median to limit the impact of
    outliers, such as a value that is off by 10x.
    """
    commune_window = Window.partitionBy("commune_code")
    median = F.median("level").over(commune_window)
    margin = CLIPPING_THRESHOLD * F.abs(median)
    clipped = history.select(
        "commune_code",
        F.greatest(median - margin, F.least("level", median + margin)).alias("level"),
        (F.max("year").over(commune_window) - F.col("year").cast("long")).alias("age"),
    )
    weights = [F.pow(F.lit(decay), "age") for decay in decays]
    levels = F.array(
        *[F.sum(weight * F.col("level")) / F.sum(weight) for weight in weights]
    )
    return clipped.groupBy("commune_code").agg(levels.alias("levels"))


def forecast_commune_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each commune's consumption in the latest year using only the earlier years.

    The history is normalised by a national index that captures weather effects, then exponentially
    smoothed. The decay factor is selected by backtesting on each commune's last year of history.
    Next year's weather is unknown, so the index is assumed to stay constant.
    """
    ensure_checkpoint_dir(spark)
    yearly = yearly_consumption(
        spark.read.parquet(f"{data_dir}/commune_year.parquet")
    ).checkpoint()
    year, conso = F.col("year"), F.col("conso")
    held_out_year = max(get_distinct_years(yearly), default=None)
    history = yearly.where(year < held_out_year)

    year_window = Window.partitionBy("commune_code").orderBy("year")
    is_consecutive = F.lag(year).over(year_window) + 1 == year
    log_change = F.when(
        is_consecutive, F.log(F.try_divide(conso, F.lag(conso).over(year_window)))
    )
    national_changes = (
        history.withColumn("change", log_change)
        .groupBy(year)
        .agg(F.percentile_approx("change", 0.5).alias("change"))
        .dropna()
        .collect()
    )
    # Weather-normalise each value to the last year of history.
    log_adjustment = sum(
        (F.when(year < row.year, row.change).otherwise(0) for row in national_changes),
        F.lit(0),
    )
    history = history.withColumn("level", conso * F.exp(log_adjustment))

    flagged_history = history.withColumn(
        "is_last", F.lead(year).over(year_window).isNull()
    )
    backtest = compute_smoothed_levels(
        flagged_history.where(~F.col("is_last")), DECAYS
    ).join(flagged_history.where(F.col("is_last")), "commune_code")
    mean_abs_errors = backtest.agg(
        *[F.avg(F.abs(F.get("levels", i) - F.col("level"))) for i in range(len(DECAYS))]
    ).first()
    # If no commune has two years of history, all errors are null and the decay has no effect.
    _, best_decay = min(zip(mean_abs_errors, DECAYS))

    return (
        yearly.where(year == held_out_year)
        .join(compute_smoothed_levels(history, [best_decay]), "commune_code")
        .select(
            "commune_code",
            year,
            conso.alias("actual"),
            F.get("levels", 0).alias("forecast"),
        )
    )
