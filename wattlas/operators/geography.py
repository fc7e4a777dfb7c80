"""Graph operations on communes: spatial adjacency and merger resolution.

Merger resolution writes each iteration to the work directory instead of checkpointing it. A
checkpoint inherits the size estimate of the join that produced it, so the estimate is squared on
every iteration. A written table has a real size, which Spark can also use to decide whether to
broadcast it.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.exact_sums import exact_sum_to_double, to_exact_parts, exact_sum
from wattlas.functions.graph import connected_components
from wattlas.functions.skew import salted_join
from wattlas.operators.bands import assign_commune_bands, summarise_communes
from wattlas.schema import FIELDS
from wattlas.sources.storage import ensure_checkpoint_dir, new_work_dir

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
SHAPES_TYPE = "array<struct<type: string, coordinates: array<array<array<double>>>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Decimal places used when summing means; exceeds double precision at their magnitude.
MEAN_DECIMALS = 18


def explode_boundary_edges(df: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Explode ``communes_df`` to one row per edge of each commune's distinct geometries.

    An edge is a pair of distinct consecutive ring vertices, with the smaller one first. Null,
    truncated and non-polygon geometries produce no edges.
    """
    # Geometries repeat across years, so deduplicate them before parsing.
    geometries_df = df.select("commune_code", "geo_shape").dropna().distinct()

    # from_json ignores text after the first value. Wrapping it in an array makes that an error.
    shapes = F.from_json(
        F.concat(F.lit("["), "geo_shape", F.lit("]")), SHAPES_TYPE, STRICT_JSON
    )
    shape = F.get("shapes", 0)
    rings = F.when(
        (F.size("shapes") == 1) & (shape["type"] == "Polygon"), shape["coordinates"]
    )
    vertex_pairs = F.arrays_zip("ring", F.slice("ring", 2, F.size("ring")))
    min_vertex = F.least("start", "end")
    max_vertex = F.greatest("start", "end")
    coordinates = [
        F.get(vertex, i) for vertex in (min_vertex, max_vertex) for i in (0, 1)
    ]
    return (
        geometries_df.join(communes_df, "commune_code")
        .withColumn("shapes", shapes)
        .select(*communes_df.columns, F.explode(rings).alias("ring"))
        .select(*communes_df.columns, F.inline(vertex_pairs).alias("start", "end"))
        .filter(F.col("start") != F.col("end"))
        .select(
            *communes_df.columns,
            *[value.alias(name) for name, value in zip(EDGE_COLUMNS, coordinates)],
        )
        .dropna(subset=EDGE_COLUMNS)
    )


def find_shared_borders(boundary_edges_df: DataFrame) -> DataFrame:
    """Return one row per shared ``border`` and member commune.

    A border groups all edges shared by exactly the same set of communes. Its key is the commune
    count plus two order-independent 64-bit hashes of their codes, which identifies the set
    without collecting it.
    """
    boundary_edges_df = boundary_edges_df.distinct().checkpoint()
    border_key = F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit(1), "commune_code")).alias("first"),
        F.bit_xor(F.xxhash64(F.lit(2), "commune_code")).alias("second"),
    )
    borders_df = (
        boundary_edges_df.groupBy(*EDGE_COLUMNS)
        .agg(border_key.alias("border"))
        .filter(F.col("border.size") > 1)
    )
    return (
        salted_join(boundary_edges_df, borders_df, EDGE_COLUMNS, ["commune_code"])
        .drop(*EDGE_COLUMNS)
        .distinct()
    )


def neighbour_consumption_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commune's consumption with the mean of the communes it shares an edge with.

    Enumerating neighbour pairs is infeasible if a million communes share a placeholder geometry.
    Instead, each border is aggregated once, and each commune sums its borders' totals and
    subtracts its own value. The sums are exact, so the subtraction loses no precision.

    To avoid double counting, communes that share several borders are counted only on the largest.
    Each border's totals are therefore grouped by the set of ``larger`` borders its communes also
    belong to. Only these sets are joined pairwise, and they never contain ordinary two-commune
    borders.
    """
    ensure_checkpoint_dir(spark)
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    communes_df = summarise_communes(df.dropna(subset=FIELDS)).select(
        "commune_code", "conso"
    )
    communes_df = communes_df.checkpoint()
    members_df = find_shared_borders(
        explode_boundary_edges(df, communes_df)
    ).checkpoint()

    multiway_borders_df = (
        members_df.filter(F.col("border.size") > 2)
        .groupBy("commune_code")
        .agg(F.sort_array(F.collect_list("border")).alias("crowded"))
        .checkpoint()
    )
    larger_borders = F.filter(
        F.coalesce("crowded", F.array()), lambda other: other > F.col("border")
    )
    members_df = (
        salted_join(
            members_df,
            multiway_borders_df,
            ["commune_code"],
            ["border"],
            "left",
            multiway_borders_df.count(),
        )
        .select("commune_code", "conso", "border", larger_borders.alias("larger"))
        .checkpoint()
    )

    conso_parts, negated_conso_parts = (
        to_exact_parts(sign * F.col("conso"), MEAN_DECIMALS) for sign in (1, -1)
    )
    agg_exprs = F.sum("n").alias("n"), exact_sum("total").alias("total")
    subtotals_df = (
        members_df.withColumns({"n": F.lit(1), "total": conso_parts})
        .groupBy("border", "larger")
        .agg(*agg_exprs)
        .checkpoint()
    )
    # Salt the self-join on ``larger`` so a border with many distinct sets is spread across tasks.
    other_subtotals_df = subtotals_df.withColumnRenamed("larger", "their_larger")
    border_totals_df = (
        salted_join(
            subtotals_df.select("border", "larger"),
            other_subtotals_df,
            ["border"],
            ["larger"],
        )
        .filter(~F.arrays_overlap("larger", "their_larger"))
        .groupBy("border", "larger")
        .agg(*agg_exprs)
    )
    self_offsets_df = members_df.filter(F.size("larger") == 0).select(
        "commune_code", F.lit(-1), negated_conso_parts
    )
    neighbour_totals_df = (
        salted_join(
            members_df, border_totals_df, ["border", "larger"], ["commune_code"]
        )
        .select("commune_code", "n", "total")
        .union(self_offsets_df)
        .groupBy("commune_code")
        .agg(*agg_exprs)
    )

    neighbour_conso = exact_sum_to_double(F.col("total"), MEAN_DECIMALS) / F.col("n")
    return communes_df.join(neighbour_totals_df, "commune_code", "left").select(
        "commune_code",
        "conso",
        F.coalesce("n", F.lit(0)).alias("neighbours"),
        neighbour_conso.alias("neighbour_conso"),
        F.try_divide("conso", neighbour_conso).alias("conso_ratio"),
    )


def consumption_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent communes in the same consumption band into zones, keyed by their lowest code.

    A single edge or zone may cover a third of all communes, so both joins are salted for skew.
    """
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    communes_df = assign_commune_bands(df.dropna(subset=FIELDS)).select(
        "commune_code", "conso_ord"
    )
    boundary_edges_df = explode_boundary_edges(df, communes_df).checkpoint()
    agg_exprs = F.min("commune_code").alias("zone_code"), F.count("*").alias(
        "zone_size"
    )

    # Link the communes on each boundary edge to the lowest code to avoid enumerating all pairs.
    join_keys = [*EDGE_COLUMNS, "conso_ord"]
    hubs_df = (
        boundary_edges_df.groupBy(*join_keys)
        .agg(*agg_exprs)
        .filter(F.col("zone_size") > 1)
    )
    graph_edges_df = salted_join(
        boundary_edges_df, hubs_df, join_keys, ["commune_code"]
    ).select(F.col("zone_code").alias("a"), F.col("commune_code").alias("b"))
    components_df = connected_components(graph_edges_df).withColumnRenamed(
        "node", "commune_code"
    )

    labelled_df = (
        communes_df.join(components_df, "commune_code", "left")
        .withColumn("label", F.coalesce("label", "commune_code"))
        .checkpoint()
    )
    zones_df = labelled_df.groupBy("label").agg(*agg_exprs)
    return salted_join(labelled_df, zones_df, ["label"], ["commune_code"]).drop("label")


def resolve_merger_chains(mergers_df: DataFrame, work_dir: str) -> DataFrame:
    """Resolve each retired code to its final successor using pointer doubling.

    Each iteration extends an unresolved chain with the chain of its current endpoint, so 40 hops
    take six iterations. A finite chain has suffixes of every shorter length, so once an iteration
    resolves no chain, all remaining chains must lead into a cycle.
    """
    spark = mergers_df.sparkSession
    year = F.col("effective_year")
    latest_first_key = F.struct(year.isNull(), -year.cast("long"), "new_code")
    chains_df = (
        mergers_df.filter(F.col("new_code") != F.col("old_code"))
        .groupBy("old_code")
        .agg(F.min(latest_first_key)["new_code"].alias("reached"))
        .withColumns({"hops": F.lit(1).cast("long"), "ended": F.lit(False)})
    )

    prev_n_unresolved = None
    for iteration in itertools.count():
        chains_df.write.parquet(f"{work_dir}/{iteration}")
        chains_df = spark.read.schema(chains_df.schema).parquet(
            f"{work_dir}/{iteration}"
        )
        unresolved_df = chains_df.filter(~F.col("ended"))
        n_unresolved = unresolved_df.count()
        if n_unresolved in (0, prev_n_unresolved):
            break
        prev_n_unresolved = n_unresolved

        successors_df = chains_df.toDF(
            "reached", "next_code", "next_hops", "next_ended"
        )
        extended_df = salted_join(
            unresolved_df, successors_df, ["reached"], ["old_code"], "left"
        ).select(
            "old_code",
            F.coalesce("next_code", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        chains_df = chains_df.filter(F.col("ended")).unionByName(extended_df)

    is_resolved = F.col("ended")
    return chains_df.select(
        "old_code",
        F.when(is_resolved, F.col("reached")).alias("current_code"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("looped"),
    )


def resolve_commune_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired commune code to its current successor.

    If a code has several successors, the latest merger is used. Chains that lead into a cycle are
    flagged as ``looped``.
    """
    mergers_df = spark.read.parquet(f"{data_dir}/commune_mergers.parquet")
    return resolve_merger_chains(mergers_df, new_work_dir(spark, "successors"))


def consumption_on_current_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate yearly residential consumption on current commune boundaries.

    This prevents mergers from showing up as discontinuities in the time series.
    """
    df = spark.read.parquet(f"{data_dir}/commune_year.parquet").dropna(subset=FIELDS)
    mergers_df = spark.read.parquet(f"{data_dir}/commune_mergers.parquet")
    successors_df = resolve_merger_chains(mergers_df, new_work_dir(spark, "successors"))
    return (
        df.groupBy("commune_code", "year")
        .agg(F.avg("res_sites").alias("sites"), F.avg("res_total_mwh").alias("mwh"))
        .join(successors_df, F.col("commune_code") == F.col("old_code"), "left")
        .groupBy(
            F.coalesce("current_code", "commune_code").alias("current_code"), "year"
        )
        .agg(
            F.count("*").alias("communes"),
            F.sum("sites").alias("sites"),
            F.sum("mwh").alias("mwh"),
        )
        .withColumn("mwh_per_site", F.try_divide("mwh", "sites"))
    )
