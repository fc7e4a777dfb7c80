"""Consumption volumes (MWh) by area: totals, rankings, concentration and growth.

The input may contain duplicate or restated rows for a commune and year. Every job first aggregates
them to a single row to avoid double counting.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlas.functions.ranking import with_running_count
from wattlas.schema import FIELDS, SECTORS

SITE_COLUMNS = [f"{prefix}_sites" for prefix in SECTORS]
TOTAL_COLUMNS = [f"{prefix}_total_mwh" for prefix in SECTORS]

TOP_DEPARTMENTS = 3
TOP_COMMUNES = 10


def unpivot_sectors(**suffixes: str) -> Column:
    """Unpivot one or more groups of sector columns into six rows labelled by ``sector``.

    ``mwh="total_mwh"`` builds a column ``mwh`` from ``res_total_mwh``, ``pro_total_mwh`` and so on.
    Jobs unpivot after aggregating, so that they shuffle one wide row instead of six.
    """
    sector_structs = [
        F.struct(
            F.lit(label).alias("sector"),
            *[
                F.col(f"{prefix}_{suffix}").alias(name)
                for name, suffix in suffixes.items()
            ],
        )
        for prefix, label in SECTORS.items()
    ]
    return F.inline(F.array(*sector_structs))


def sector_leaders_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three departments by consumption for each year and sector."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    department_lookup = spark.read.parquet(f"{data_dir}/departments.parquet")
    department_totals = (
        rows.groupBy("year", "department", "commune_code")
        .agg(*[F.avg(name).alias(name) for name in TOTAL_COLUMNS])
        .groupBy("year", "department")
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
        .select("year", "department", unpivot_sectors(mwh="total_mwh"))
    )

    # The window partitions and the broadcast lookup are small: one row per department.
    sector_window = Window.partitionBy("year", "sector")
    ranked = department_totals.withColumns(
        {
            "position": F.row_number().over(
                sector_window.orderBy(F.desc("mwh"), "department")
            ),
            "share_pct": F.try_divide(
                100 * F.col("mwh"), F.sum("mwh").over(sector_window)
            ),
        }
    )
    return (
        ranked.filter(F.col("position") <= TOP_DEPARTMENTS)
        .join(F.broadcast(department_lookup), "department", "left")
        .select(
            "year",
            "sector",
            "position",
            "department",
            "department_name",
            "mwh",
            "share_pct",
        )
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sites and MWh per year and sector to group, department, region and country level.

    Regions come from the department lookup, not the input rows. Unknown departments are grouped
    under a null region.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    departments = spark.read.parquet(f"{data_dir}/departments.parquet")
    measure_cols = SITE_COLUMNS + TOTAL_COLUMNS
    # The lookup is a fixed list of about a hundred departments, so it is safe to broadcast.
    communes = (
        rows.groupBy("year", "department", "group_code", "commune_code")
        .agg(*[F.avg(name).alias(name) for name in measure_cols])
        .join(
            F.broadcast(departments.select("department", "region_code")),
            "department",
            "left",
        )
    )

    area_cols = ["region_code", "department", "group_code"]
    grouping_sets = [
        ["year", *area_cols[:depth]] for depth in range(len(area_cols) + 1)
    ]
    area_level = (
        F.when(F.grouping("region_code") == 1, "country")
        .when(F.grouping("department") == 1, "region")
        .when(F.grouping("group_code") == 1, "department")
        .otherwise("group")
    )
    totals = communes.groupingSets(grouping_sets, "year", *area_cols).agg(
        area_level.alias("area_level"),
        F.count_distinct("commune_code").alias("communes"),
        *[F.sum(name).alias(name) for name in measure_cols],
    )
    return (
        totals.select("*", unpivot_sectors(sites="sites", mwh="total_mwh"))
        .select("area_level", "year", "sector", *area_cols, "communes", "sites", "mwh")
        .withColumn("mwh_per_site", F.try_divide("mwh", "sites"))
    )


def top_communes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by consumption per department and year, with their share."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    group_cols = ["department", "year"]
    communes = rows.groupBy(*group_cols, "commune_code").agg(
        F.max(sum(F.col(name) for name in TOTAL_COLUMNS)).alias("total_mwh")
    )

    # A rank-only window lets Spark apply the top-ten limit in each task before the shuffle.
    # A sum over the same window would send a whole department to one task.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_mwh"), "commune_code"
    )
    top_communes = communes.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= TOP_COMMUNES)
    department_totals = communes.groupBy(*group_cols).agg(
        F.sum("total_mwh").alias("area_mwh")
    )
    share_pct = F.try_divide(100 * F.col("total_mwh"), F.col("area_mwh"))
    return top_communes.join(department_totals, group_cols).select(
        *group_cols,
        "position",
        "commune_code",
        "total_mwh",
        share_pct.alias("share_pct"),
    )


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top 1% share of consumption for each year and sector.

    Only communes with positive consumption in the sector are included.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    group_cols = ["year", "sector"]
    value_counts = (
        rows.groupBy("year", "commune_code")
        .agg(*[F.avg(name).alias(name) for name in TOTAL_COLUMNS])
        .select("year", unpivot_sectors(value="total_mwh"))
        .filter(F.col("value") > 0)
        .groupBy(*group_cols, "value")
        .count()
    )
    ranked = with_running_count(value_counts, group_cols, ["value"], weight="count")

    # Tied values span ranks i = n_before + 1 ... n_before + count. Sum 2i - n - 1 over those ranks.
    value = F.col("value")
    count = F.col("count")
    n_before = F.col("n_before")
    n = F.col("n_total")
    gini_terms = value * count * (2 * n_before + count - n) / n
    n_in_top = F.least(
        count, F.greatest(n_before + count - (n - F.ceil(n / 100)), F.lit(0))
    )
    total_mwh = F.sum(value * count)
    return ranked.groupBy(*group_cols).agg(
        F.sum(count).alias("communes"),
        total_mwh.alias("mwh"),
        (F.sum(gini_terms) / total_mwh).alias("gini"),
        (100 * F.sum(value * n_in_top) / total_mwh).alias("top_share_pct"),
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each department's year-over-year growth into site count and consumption per site.

    Only communes present in the department in both years are compared, so that reporting gaps
    are not mistaken for growth.
    """
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    measure_cols = SITE_COLUMNS + TOTAL_COLUMNS
    commune_years = rows.groupBy("department", "commune_code", "year").agg(
        *[F.avg(name).alias(name) for name in measure_cols]
    )
    commune_window = Window.partitionBy("department", "commune_code").orderBy("year")
    consecutive_years = commune_years.withColumns(
        {
            f"{name}_before": F.lag(name).over(commune_window)
            for name in ["year", *measure_cols]
        }
    ).filter(F.col("year_before") + 1 == F.col("year"))

    totals = consecutive_years.groupBy("department", "year").agg(
        F.count("*").alias("communes"),
        *[F.sum(name).alias(name) for name in measure_cols],
        *[F.sum(f"{name}_before").alias(f"{name}_before") for name in measure_cols],
    )
    unpivot_expr = unpivot_sectors(
        mwh="total_mwh",
        mwh_before="total_mwh_before",
        sites="sites",
        sites_before="sites_before",
    )
    mwh_ratio = F.try_divide("mwh", "mwh_before")
    sites_ratio = F.try_divide("sites", "sites_before")
    return totals.select("*", unpivot_expr).select(
        "department",
        "year",
        "sector",
        "communes",
        "mwh",
        "mwh_before",
        mwh_ratio.alias("mwh_ratio"),
        sites_ratio.alias("sites_ratio"),
        F.try_divide(mwh_ratio, sites_ratio).alias("per_site_ratio"),
    )
