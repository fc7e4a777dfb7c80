"""Dominant sector analysis by commune and department.

A row's *dominant sector* is the one with the highest MWh per site. A department's *top sector* is
its most frequent dominant sector. A sector's *leader* is the department with the highest count
among those where it is the top sector. Because selection has two steps, the leader need not be the
department where the sector dominates most often, and a sector that never ranks first has no leader.

Rows are partially aggregated before the shuffle, so each department needs only six counters per
task, regardless of its size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.schema import (
    FIELDS,
    PREPARED_SCHEMA,
    SECTORS_WITH_PUBLISHED_AVERAGES,
    SECTOR_LABELS,
    SECTORS,
)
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

AVERAGE_COLUMNS = [f"{prefix}_avg_mwh" for prefix in SECTORS]


def with_sector_averages(df: DataFrame) -> DataFrame:
    """Add MWh per site for the four sectors that publish only a site count and a total.

    A non-zero total with zero sites yields infinity with the sign of the total. If both are zero,
    the result is null rather than NaN, which Spark would sort above every number.
    """
    averages = {}
    for prefix in SECTORS:
        if prefix not in SECTORS_WITH_PUBLISHED_AVERAGES:
            sites = F.col(f"{prefix}_sites")
            total = F.col(f"{prefix}_total_mwh")
            averages[f"{prefix}_avg_mwh"] = F.when(sites != 0, total / sites).when(
                total != 0, total * float("inf")
            )
    return df.withColumns(averages)


def with_dominant_sector(df: DataFrame) -> DataFrame:
    """Add the sector averages and ``sector_ord``, the index of the highest (first on ties)."""
    max_average = F.greatest(*AVERAGE_COLUMNS)
    sector_ord = F.array_position(F.array(*AVERAGE_COLUMNS), max_average) - 1
    return with_sector_averages(df).withColumn("sector_ord", sector_ord.cast("int"))


def compute_sector_standings(
    df: DataFrame, keys: list[str], weight: str | None = None
) -> DataFrame:
    """Count each group's rows by ``sector_ord`` and identify its top sector.

    Returns the keys, ``n_rows``, the six ``counts`` in sector order (including zeros), and the top
    ``sector`` with its count ``n``. If ``weight`` is set, rows are weighted by that column.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    sector_ord = F.col("sector_ord")
    counts = [
        F.sum(F.when(sector_ord == i, row_weight).otherwise(0))
        for i in range(len(SECTORS))
    ]
    max_count = F.array_max("counts")
    top_sector = F.lit(SECTOR_LABELS)[F.array_position("counts", max_count) - 1]
    return (
        df.groupBy(*keys)
        .agg(F.sum(row_weight).alias("n_rows"), F.array(*counts).alias("counts"))
        .withColumns({"sector": top_sector, "n": max_count})
    )


def select_top_departments(standings_df: DataFrame) -> DataFrame:
    """Select each top sector's leading department, then format and number the report lines."""
    rank_window = Window.partitionBy("sector").orderBy(F.desc("n"), "department")
    leaders_df = standings_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).where(F.col("rank") == 1)
    # At most six rows remain, so an unpartitioned window is safe.
    return leaders_df.select(
        F.row_number().over(Window.orderBy("sector")).alias("position"),
        "sector",
        "department",
        "n",
        F.format_string("Département %s (%d)", "department", "n").alias("report"),
    )


def format_sector_counts(counts: Column) -> Column:
    """Format the six sector counts as ``Résidentiel:0,Professionnel:3,...``."""
    template = ",".join(f"{label}:%d" for label in SECTOR_LABELS)
    return F.format_string(template, *[counts[i] for i in range(len(SECTORS))])


def run_sector_analysis(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    strict: bool = False,
    input_format: str = "text",
) -> DataFrame:
    """Find each sector's leading department in prepared files, and return the report.

    Writes each department's six counts to ``OUT`` and the report to ``OUT-final``, both as
    tab-separated text sorted in byte order. Invalid lines are quarantined in ``OUT-rejected``, or
    fail the job if ``strict`` is set. Either all outputs are published or none are.
    """
    outputs = [output_prefix, f"{output_prefix}-final", f"{output_prefix}-rejected"]
    with published_together(spark, input_path, outputs) as (
        counts_dir,
        final_dir,
        quarantine_dir,
    ):
        # The quarantine and the counts reuse one materialized table of a few bytes per line.
        parsed_df = parse_lines(
            read_lines(spark, input_path, input_format), PREPARED_SCHEMA
        )
        labelled_df = with_dominant_sector(parsed_df).select(
            "place", "rejection", "department", "sector_ord"
        )
        valid_df = quarantine_rejected_lines(
            materialize_with_line_numbers(labelled_df), quarantine_dir, strict
        )
        standings_df = compute_sector_standings(valid_df, ["department"]).checkpoint()
        leaders_df = select_top_departments(standings_df).checkpoint()

        (
            standings_df.orderBy("department")
            .select(
                F.concat_ws("\t", "department", format_sector_counts(F.col("counts")))
            )
            .write.text(counts_dir)
        )
        # The report has at most six lines, so write a single file.
        (
            leaders_df.coalesce(1)
            .sortWithinPartitions("position")
            .select(F.concat_ws("\t", "sector", "report"))
            .write.text(final_dir)
        )
    return leaders_df


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sector's leading department from the prepared files."""
    output_prefix = f"{new_work_dir(spark, 'sector-analysis')}/sector-output"
    input_path = f"{data_dir}/prepared_lines.parquet"
    return run_sector_analysis(spark, input_path, output_prefix, input_format="parquet")


def sector_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MWh per site in all six sectors for every complete row."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    return with_sector_averages(clean_df).select(
        "year", "commune_code", *AVERAGE_COLUMNS
    )


def dominant_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every complete row with the sector that has the highest consumption per site."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    return with_dominant_sector(clean_df).select(
        "year",
        "commune_code",
        "department",
        *AVERAGE_COLUMNS,
        "sector_ord",
        F.lit(SECTOR_LABELS)[F.col("sector_ord")].alias("sector"),
    )


def department_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of the six sectors dominates in each department.

    Counts rows, not distinct communes: a commune counts once per year, plus any duplicates.
    """
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    return (
        compute_sector_standings(with_dominant_sector(clean_df), ["department"])
        .select("department", F.posexplode("counts").alias("sector_ord", "n"))
        .withColumn("sector", F.lit(SECTOR_LABELS)[F.col("sector_ord")])
        .select("department", "sector_ord", "sector", "n")
    )


def top_sector_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top sector and its six sector counts formatted as text."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    standings_df = compute_sector_standings(
        with_dominant_sector(clean_df), ["department"]
    )
    report = format_sector_counts(F.col("counts"))
    return standings_df.select("department", "sector", "n", report.alias("report"))


def top_department_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's leading department across all years of the typed table."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    standings_df = compute_sector_standings(
        with_dominant_sector(clean_df), ["department"]
    )
    return select_top_departments(standings_df).select("sector", "department", "n")


def sector_leaders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's leading department per year, with the previous year's leader."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    standings_df = compute_sector_standings(
        with_dominant_sector(clean_df), ["year", "department"]
    )
    leaders_df = standings_df.groupBy("year", "sector").agg(
        F.min_by("department", F.struct(-F.col("n"), "department")).alias("department"),
        F.max("n").alias("n"),
        F.count("*").alias("departments_won"),
    )
    year_window = Window.partitionBy("sector").orderBy("year")
    is_consecutive = F.lag("year").over(year_window) + 1 == F.col("year")
    return leaders_df.withColumn(
        "previous_department",
        F.when(is_consecutive, F.lag("department").over(year_window)),
    )


def sector_leaders_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sector leaders after deduplicating to the latest record per commune.

    This removes the bias towards departments whose communes have more years or duplicate rows.
    """
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    latest_first = F.struct(-F.col("year").cast("long"), "department", "sector_ord")
    latest_df = (
        with_dominant_sector(clean_df)
        .groupBy("commune_code")
        .agg(F.min(latest_first).alias("latest"))
        .select("latest.department", "latest.sector_ord")
    )
    rank_window = Window.partitionBy("sector").orderBy(F.desc("n"), "department")
    return (
        compute_sector_standings(latest_df, ["department"])
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") == 1)
        .select("sector", "department", "n", F.col("n_rows").alias("communes"))
    )


def dominant_sector_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each commune's history into runs of consecutive years with the same dominant sector."""
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    yearly_df = compute_sector_standings(
        with_dominant_sector(clean_df), ["commune_code", "year"]
    )

    # Duplicates are already aggregated, so each window partition has one row per year.
    year_window = Window.partitionBy("commune_code").orderBy("year")
    is_consecutive = F.lag("year").over(year_window) + 1 == F.col("year")
    is_run_start = ~F.col("previous_sector").eqNullSafe(F.col("sector"))
    return (
        yearly_df.withColumn(
            "previous_sector", F.when(is_consecutive, F.lag("sector").over(year_window))
        )
        .withColumn(
            "first_year", F.max(F.when(is_run_start, F.col("year"))).over(year_window)
        )
        .groupBy("commune_code", "first_year")
        .agg(
            F.max("year").alias("last_year"),
            F.min("sector").alias("sector"),
            F.min_by("previous_sector", "year").alias("previous_sector"),
        )
    )


def group_identical_votes(votes_df: DataFrame) -> DataFrame:
    """Keep one representative commune per vote pattern and add the group size as ``n_communes``.

    A vote is a commune's row ``count`` for one ``department`` and ``sector_ord``. A few years and
    six sectors allow only a limited number of patterns, so the result barely grows with more
    communes.
    """
    groups_df = (
        votes_df.groupBy("commune_code")
        .agg(
            F.bit_xor(F.xxhash64("department", "sector_ord", "count")).alias("pattern")
        )
        .groupBy("pattern")
        .agg(
            F.min("commune_code").alias("commune_code"),
            F.count("*").alias("n_communes"),
        )
        .drop("pattern")
        .checkpoint()
    )
    return salted_join(
        votes_df,
        groups_df,
        ["commune_code"],
        ["department"],
        lookup_rows=groups_df.count(),
    )


def bootstrap_votes(grouped_votes_df: DataFrame, redraws: int, seed: int) -> DataFrame:
    """Return partial sums of the ``weighted`` votes per ``redraw``, department and sector.

    The sum of n Poisson(1) weights is Poisson(n), so each group of communes needs one draw per
    resample. The draw is seeded by the group's representative commune, so all votes in a group get
    the same weight regardless of which task processes them.
    """

    def sum_votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (department, sector_ord), votes in batch.groupby(
                ["department", "sector_ord"]
            ):
                weighted = sum(
                    count
                    * np.random.default_rng(group_seed % 2**64).poisson(n, redraws)
                    for group_seed, n, count in votes[["lot", "n_communes", "count"]]
                    .to_numpy()
                    .tolist()
                )
                key_values = {"department": department, "sector_ord": sector_ord}
                yield pd.DataFrame(
                    {"redraw": range(redraws), **key_values, "weighted": weighted}
                )

    # Range partitioning co-locates a department's votes while splitting large departments evenly.
    # Each vote is resampled many times, so these partitions must not be coalesced.
    n_partitions = int(
        grouped_votes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        grouped_votes_df.withColumn("lot", F.xxhash64("commune_code", F.lit(seed)))
        .repartitionByRange(n_partitions, "department", "sector_ord", "lot")
        .sortWithinPartitions("department", "sector_ord")
        .mapInPandas(
            sum_votes, "redraw int, department string, sector_ord int, weighted long"
        )
    )


def sector_leader_stability(
    spark: SparkSession, data_dir: str, *, redraws: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the stability of top sectors and sector leaders by resampling communes.

    Uses a Poisson bootstrap: in each resample, all rows of a commune share one weight, even across
    departments. ``win_chance`` is the fraction of resamples in which the sector is the department's
    top sector, and ``lead_chance`` the fraction in which the department also leads the sector. A
    department whose weights are all zero has no top sector.

    Communes with identical votes are sampled together, so adding more does not increase the
    resampling cost. Weights are seeded by commune code, so they are unaffected by row order or task
    retries. The standard error is at most ``0.5 / sqrt(redraws)``.
    """
    if redraws < 1:
        raise ValueError("At least one redraw is needed.")
    ensure_checkpoint_dir(spark)
    clean_df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    votes_df = (
        with_dominant_sector(clean_df)
        .groupBy("commune_code", "department", "sector_ord")
        .count()
    )
    votes_df = votes_df.checkpoint()

    resampled_df = bootstrap_votes(group_identical_votes(votes_df), redraws, seed)
    rank_window = Window.partitionBy("redraw", "sector").orderBy(
        F.desc("n"), "department"
    )
    probabilities_df = (
        compute_sector_standings(resampled_df, ["redraw", "department"], "weighted")
        .where(F.col("n") > 0)
        .withColumn("leads", F.row_number().over(rank_window) == 1)
        .groupBy("department", "sector")
        .agg(
            (F.count("*") / redraws).alias("win_chance"),
            (F.count_if("leads") / redraws).alias("lead_chance"),
        )
    )
    return (
        compute_sector_standings(votes_df, ["department"], "count")
        .select("department", F.posexplode("counts").alias("sector_ord", "n"))
        .select(
            "department", F.lit(SECTOR_LABELS)[F.col("sector_ord")].alias("sector"), "n"
        )
        .join(probabilities_df, ["department", "sector"], "left")
        .fillna(0.0, ["win_chance", "lead_chance"])
    )
