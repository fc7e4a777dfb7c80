"""Versioned tables that are loaded incrementally with revisions and new years.

A table is a series of immutable ``version=N`` folders. Each load writes the next version, so
readers always see a consistent table and an interrupted load can safely be retried. For large
tables, a version holds only the changed rows, which are merged with the latest snapshot on read.
Files are sorted by commune, so small loads can skip most of the stored data.

For each commune and year, the revision with the greatest ``published_at`` takes precedence, with
ties broken by ``revision_id``. The result does not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlas.functions.exact_sums import exact_sum
from wattlas.functions.ranking import MAX_BROADCAST_ROWS, with_running_count
from wattlas.functions.skew import salted_join
from wattlas.operators.bands import (
    aggregate_commune_totals,
    extract_features,
    compute_quantile_cuts,
    summarise_totals,
)
from wattlas.operators.sectors import compute_sector_standings, with_dominant_sector
from wattlas.schema import (
    FIELDS,
    MAX_YEARS,
    MEASURES,
    PREPARED_SCHEMA,
    SECTOR_LABELS,
    TEXT_FIELDS,
    is_complete,
)
from wattlas.sources.storage import (
    ensure_checkpoint_dir,
    list_committed_versions,
    glob_paths,
    new_work_dir,
)

KEY = ["commune_code", "year"]
HISTORY_KEY = [*KEY, "revision_id"]
REVISION_COLUMNS = ["revision_id", "published_at", "withdrawn"]

# Compact a table into a full snapshot after this many versions to keep reads fast.
SNAPSHOT_EVERY = 50
# Up to this many communes are looked up with a filter pushed down to Parquet; more use a join.
MAX_LISTED_COMMUNES = 200

# A withdrawn key keeps a tombstone row, so that a late-arriving older revision cannot restore it.
CURRENT_SCHEMA = (
    StructType(list(PREPARED_SCHEMA))
    .add("revision_id", "long")
    .add("published_at", "timestamp")
    .add("withdrawn", "boolean")
)
HISTORY_SCHEMA = (
    StructType(list(PREPARED_SCHEMA))
    .add("revision_id", "long")
    .add("valid_from", "timestamp")
    .add("withdrawn", "boolean")
    .add("version_no", "integer")
    .add("valid_to", "timestamp")
    .add("changed_columns", "string")
)
VOTES_SCHEMA = (
    "commune_code string, year int, department string, sector_ord int, "
    "revision_id long, published_at timestamp, withdrawn boolean, "
    "replaced struct<department: string, sector_ord: int>"
)
COUNTS_SCHEMA = "department string, sector_ord int, n bigint"
CUTS_SCHEMA = (
    "loaded_year int, metric string, communes bigint, min_value double, max_value double, "
    "cut1 double, cut2 double, cut3 double"
)


def list_active_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """List the folders that make up a table: its latest snapshot, then each later version.

    New readers need no other version or snapshot, so a retention job may remove the rest.
    """
    snapshots = list_committed_versions(spark, table_dir, "snapshot")[-1:]
    deltas = [
        n
        for n in list_committed_versions(spark, table_dir)
        if n > max(snapshots, default=-1)
    ]
    return [
        *[f"{table_dir}/snapshot={version}" for version in snapshots],
        *[f"{table_dir}/version={version}" for version in deltas],
    ]


def read_table(
    spark: SparkSession, table_dir: str, schema: StructType | str, key: list[str] = KEY
) -> DataFrame:
    """Read a versioned table, returning the latest version of the row for each ``key``."""
    folders = list_active_folders(spark, table_dir)
    base = spark.read.schema(schema).parquet(*folders[:1])
    if len(folders) < 2:
        return base

    changes = (
        spark.read.schema(schema).option("basePath", table_dir).parquet(*folders[1:])
    )
    changed_keys = changes.select(*key)
    if changes.count() <= MAX_BROADCAST_ROWS:
        changed_keys = F.broadcast(changed_keys)
    latest_window = Window.partitionBy(*key).orderBy(F.desc("version"))
    return (
        changes.withColumn("rank", F.row_number().over(latest_window))
        .filter(F.col("rank") == 1)
        .select(*base.columns)
        .unionByName(base.join(changed_keys, key, "left_anti"))
    )


def write_version(changes: DataFrame, table_dir: str, key: list[str] = KEY) -> None:
    """Write changed rows as the next version of a table. Do nothing if there are none.

    If a snapshot is due, it is written first so that it never includes the latest version, whose
    changes may still be needed to resume an interrupted load.
    """
    spark = changes.sparkSession
    ensure_checkpoint_dir(spark)
    changes = changes.checkpoint()
    if changes.isEmpty():
        return

    folders = list_active_folders(spark, table_dir)
    latest_version = int(folders[-1].rpartition("=")[2]) if folders else 0
    if len(folders) > SNAPSHOT_EVERY:
        snapshot = read_table(
            spark, table_dir, changes.schema, key
        ).sortWithinPartitions(*key)
        snapshot.write.mode("overwrite").parquet(
            f"{table_dir}/snapshot={latest_version}"
        )
    changes = changes.sortWithinPartitions(*key)
    changes.write.mode("overwrite").parquet(f"{table_dir}/version={latest_version + 1}")


def filter_to_loaded_communes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter a stored table to the communes in a batch, if there are few enough for an IN filter.

    The predicate is pushed down to the scan, which skips all other pages of the sorted files. A
    larger batch needs most pages anyway, so the table is returned unfiltered.
    """
    codes = batch.select("commune_code").distinct().take(MAX_LISTED_COMMUNES + 1)
    if len(codes) > MAX_LISTED_COMMUNES:
        return stored
    return stored.filter(F.col("commune_code").isin([code for (code,) in codes]))


def deduplicate_export(export: DataFrame) -> DataFrame:
    """Keep the most complete row per commune and year, breaking ties by greatest field values.

    Rows with a null key are dropped. The revision columns are added with a null ``revision_id``
    and ``published_at``, and ``withdrawn`` set to false.
    """
    rows = export.dropna(subset=KEY).replace(float("nan"), None)
    non_null_count = sum(F.isnotnull(name).cast("int") for name in FIELDS)
    return (
        rows.groupBy(*KEY)
        .agg(F.max(F.struct(non_null_count, *FIELDS)).alias("best"))
        .select(
            *[f"best.{name}" for name in FIELDS],
            F.lit(None).cast("long").alias("revision_id"),
            F.lit(None).cast("timestamp").alias("published_at"),
            F.lit(False).alias("withdrawn"),
        )
    )


def select_newer_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each key's latest revision if it is newer than the stored row, added as ``replaced``.

    ``revisions`` must have the table's columns and no null keys.
    """
    latest_window = Window.partitionBy(*KEY).orderBy(
        F.desc("published_at"), F.desc("revision_id")
    )
    existing = filter_to_loaded_communes(stored, revisions).select(
        *KEY, F.struct("*").alias("replaced")
    )
    stored_precedence = F.struct("replaced.published_at", "replaced.revision_id")
    is_newer = F.struct("published_at", "revision_id") > stored_precedence
    return (
        revisions.withColumn("rank", F.row_number().over(latest_window))
        .filter(F.col("rank") == 1)
        .join(existing, KEY, "left")
        .filter(F.col("replaced.revision_id").isNull() | is_newer)
        .select(*revisions.columns, "replaced")
    )


def load_revisions(
    export: DataFrame, revisions: DataFrame, table_dir: str
) -> DataFrame:
    """Merge a batch of revisions into the current-state table and return its active rows.

    The initial load stores the export as version 0. A revision upserts or soft-deletes a whole
    row. Rows and revisions with a null commune or year are quarantined in ``without-key``.
    """
    spark = export.sparkSession
    quarantine_dir = f"{table_dir}/without-key"
    has_null_key = F.col("commune_code").isNull() | F.col("year").isNull()
    if not list_committed_versions(spark, table_dir):
        export.filter(has_null_key).write.mode("overwrite").parquet(
            f"{quarantine_dir}/rows"
        )
        base = deduplicate_export(export).sortWithinPartitions(*KEY)
        base.write.mode("overwrite").parquet(f"{table_dir}/version=0")

    invalid_revisions = revisions.filter(has_null_key).distinct()
    if glob_paths(spark, f"{quarantine_dir}/revisions"):
        quarantined = spark.read.schema(revisions.schema).parquet(
            f"{quarantine_dir}/revisions"
        )
        invalid_revisions = invalid_revisions.join(
            quarantined, "revision_id", "left_anti"
        )
    invalid_revisions.write.mode("append").parquet(f"{quarantine_dir}/revisions")

    valid_revisions = revisions.filter(~has_null_key).replace(float("nan"), None)
    stored = read_table(spark, table_dir, CURRENT_SCHEMA).select(
        *KEY, *REVISION_COLUMNS
    )
    changes = select_newer_revisions(
        valid_revisions.select(*FIELDS, *REVISION_COLUMNS), stored
    )
    write_version(changes.drop("replaced"), table_dir)

    table = read_table(spark, table_dir, CURRENT_SCHEMA)
    return table.filter(~F.col("withdrawn")).select(*FIELDS, "revision_id")


def load_history(revisions: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of revisions into the SCD Type 2 history per commune and year, and return it.

    A late-arriving revision can fall between stored versions, so all versions of the affected keys
    are renumbered and compared again. Only rows that differ from the stored ones are written, so
    the load is idempotent.
    """
    spark = revisions.sparkSession
    ensure_checkpoint_dir(spark)
    incoming = (
        revisions.dropna(subset=KEY)
        .replace(float("nan"), None)
        .select(
            *FIELDS,
            "revision_id",
            F.col("published_at").alias("valid_from"),
            "withdrawn",
        )
    )
    stored = filter_to_loaded_communes(
        read_table(spark, table_dir, HISTORY_SCHEMA, HISTORY_KEY), incoming
    )
    batch_keys = incoming.select(*KEY).distinct().checkpoint()
    stored = salted_join(
        stored, batch_keys, KEY, ["revision_id"], "left_semi", batch_keys.count()
    )
    # Rows with the same revision_id are exact duplicates, so distinct() is enough to deduplicate.
    versions = stored.select(*incoming.columns).union(incoming).distinct()

    # Avoid lag and lead: a single skewed key may hold most of the revisions. Instead, number the
    # versions and find adjacent ones with self-joins, which partition evenly.
    version_no = F.col("version_no")
    numbered = (
        with_running_count(versions, KEY, ["valid_from", "revision_id"])
        .select(
            *incoming.columns, (F.col("n_before") + 1).cast("int").alias("version_no")
        )
        .checkpoint()
    )
    previous_versions = numbered.select(
        *KEY,
        (version_no + 1).alias("version_no"),
        F.col("withdrawn").alias("was_withdrawn"),
        F.array(*TEXT_FIELDS).alias("old_texts"),
        F.array(*MEASURES).alias("old_measures"),
    )
    next_versions = numbered.select(
        *KEY,
        (version_no - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    is_equal = F.concat(
        F.zip_with(F.array(*TEXT_FIELDS), "old_texts", lambda a, b: a.eqNullSafe(b)),
        F.zip_with(F.array(*MEASURES), "old_measures", lambda a, b: a.eqNullSafe(b)),
    )
    changed_cols = F.zip_with(
        F.lit(TEXT_FIELDS + MEASURES), is_equal, lambda c, eq: F.when(~eq, c)
    )
    is_comparable = ~F.col("withdrawn") & ~F.col("was_withdrawn")
    rebuilt = (
        numbered.join(previous_versions, [*KEY, "version_no"], "left")
        .join(next_versions, [*KEY, "version_no"], "left")
        .withColumn(
            "changed_columns", F.when(is_comparable, F.array_join(changed_cols, ","))
        )
        .select(*HISTORY_SCHEMA.fieldNames())
    )

    state = F.struct("revision_id", "version_no", "valid_to", "changed_columns").alias(
        "state"
    )
    changes = rebuilt.select("*", state).join(
        stored.select(state), "state", "left_anti"
    )
    write_version(changes.drop("state"), table_dir, HISTORY_KEY)
    return read_table(spark, table_dir, HISTORY_SCHEMA, HISTORY_KEY)


def to_sector_votes(rows: DataFrame) -> DataFrame:
    """Project base rows or revisions to their key, department, dominant sector and revision data.

    ``sector_ord`` is null for withdrawn or incomplete rows, which excludes them from the counts.
    """
    sector_ord = F.when(~F.col("withdrawn") & is_complete(), F.col("sector_ord"))
    return with_dominant_sector(rows).select(
        *KEY, "department", sector_ord.alias("sector_ord"), *REVISION_COLUMNS
    )


def load_sector_counts(
    export: DataFrame, revisions: DataFrame, store_dir: str
) -> DataFrame:
    """Apply a batch of revisions to the stored sector counts and compare them with the baseline.

    The ``votes`` table holds the current and previous department and dominant sector of each
    commune and year. Each of its versions has a matching ``counts`` version, computed incrementally
    from that version's rows by subtracting the replaced votes and adding the new ones.
    """
    spark = export.sparkSession
    votes_dir = f"{store_dir}/votes"
    counts_dir = f"{store_dir}/counts"
    if not list_committed_versions(spark, votes_dir):
        base = to_sector_votes(deduplicate_export(export)).sortWithinPartitions(*KEY)
        base.write.mode("overwrite").parquet(f"{votes_dir}/version=0")

    stored = read_table(spark, votes_dir, VOTES_SCHEMA).drop("replaced")
    changes = select_newer_revisions(
        to_sector_votes(revisions.dropna(subset=KEY)), stored
    )
    replaced_vote = F.struct("replaced.department", "replaced.sector_ord")
    write_version(changes.withColumn("replaced", replaced_vote), votes_dir)

    # This also backfills the counts if an earlier load was interrupted between the two writes.
    applied_versions = list_committed_versions(spark, counts_dir)
    vote_versions = list_committed_versions(spark, votes_dir)
    for version in (v for v in vote_versions if v > max(applied_versions, default=-1)):
        votes = spark.read.schema(VOTES_SCHEMA).parquet(
            f"{votes_dir}/version={version}"
        )
        (
            spark.read.schema(COUNTS_SCHEMA)
            .parquet(*[f"{counts_dir}/version={v}" for v in applied_versions[-1:]])
            .union(votes.select("department", "sector_ord", F.lit(1)))
            .union(votes.select("replaced.*", F.lit(-1)))
            .filter(F.col("sector_ord").isNotNull())
            .groupBy("department", "sector_ord")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > 0)
            .write.mode("overwrite")
            .parquet(f"{counts_dir}/version={version}")
        )
        applied_versions.append(version)

    return compare_counts(
        spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_dir}/version=0"),
        spark.read.schema(COUNTS_SCHEMA).parquet(
            f"{counts_dir}/version={applied_versions[-1]}"
        ),
    )


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two versions of the sector counts and flag each department's top sector in each."""
    summary = F.struct("counts", "sector")
    old = compute_sector_standings(before, ["department"], "n").select(
        "department", summary.alias("old")
    )
    new = compute_sector_standings(after, ["department"], "n").select(
        "department", summary.alias("new")
    )
    return (
        old.join(new, "department", "full")
        .select("*", F.posexplode(F.lit(SECTOR_LABELS)).alias("sector_ord", "sector"))
        .select(
            "department",
            "sector",
            F.coalesce(F.get("old.counts", "sector_ord"), F.lit(0)).alias("n_before"),
            F.coalesce(F.get("new.counts", "sector_ord"), F.lit(0)).alias("n_after"),
            F.equal_null("sector", "old.sector").alias("wins_before"),
            F.equal_null("sector", "new.sector").alias("wins_after"),
        )
    )


def load_years(rows: DataFrame, store_dir: str) -> DataFrame:
    """Merge each new year of ``rows`` into the commune summary; return every load's quantile cuts.

    The summary is stored as mergeable aggregates, so loading a year never rescans earlier years'
    rows. A year is committed once its cuts are written along with a fingerprint of its rows.
    Reloading a year with the same rows is a no-op. Any other rows for that year or an earlier one
    raise ``ValueError``, because they would change cuts that are already published.
    """
    spark = rows.sparkSession
    totals_dir = f"{store_dir}/summary"
    cuts_dir = f"{store_dir}/cuts"
    loaded_years = list_committed_versions(spark, cuts_dir, "loaded_year")
    cuts_reader = spark.read.schema(f"{CUTS_SCHEMA}, fingerprint long").option(
        "basePath", cuts_dir
    )

    # Stage the totals partitioned by year in one pass to avoid scanning the source once per year.
    yearly = aggregate_commune_totals(
        extract_features(rows.dropna(subset=FIELDS)), within=["year"]
    )
    staging_dir = new_work_dir(spark, "yearly-totals")
    yearly.write.partitionBy("year").parquet(staging_dir)
    yearly = spark.read.schema(yearly.schema).parquet(staging_dir)
    fingerprints = dict(
        yearly.groupBy("year").agg(F.bit_xor(F.xxhash64("*"))).take(MAX_YEARS + 1)
    )
    if len(fingerprints) > MAX_YEARS:
        raise ValueError(f"The rows have more than {MAX_YEARS} different years.")

    if loaded_years:
        stored_cuts = cuts_reader.parquet(
            *[f"{cuts_dir}/loaded_year={year}" for year in loaded_years]
        )
        stored_fingerprints = dict(
            stored_cuts.select("loaded_year", "fingerprint").collect()
        )
        for year, fingerprint in sorted(fingerprints.items()):
            if year <= loaded_years[-1] and fingerprint != stored_fingerprints.get(
                year
            ):
                raise ValueError(
                    f"Cannot load {year} after {loaded_years[-1]}: its rows are not those in the store. "
                    "Load all years into a new one."
                )

    for year in sorted(fingerprints.keys() - loaded_years):
        previous_paths = [
            f"{totals_dir}/loaded_year={last_year}" for last_year in loaded_years[-1:]
        ]
        reader = spark.read.schema(yearly.drop("year").schema)
        totals = reader.parquet(*previous_paths, f"{staging_dir}/year={year}")
        (
            totals.groupBy("commune_code")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                exact_sum("conso_sum").alias("conso_sum"),
                F.max("latest").alias("latest"),
            )
            .write.mode("overwrite")
            .parquet(f"{totals_dir}/loaded_year={year}")
        )
        (
            compute_quantile_cuts(
                summarise_totals(reader.parquet(f"{totals_dir}/loaded_year={year}"))
            )
            .withColumns({f"cut{i + 1}": F.get("cuts", i) for i in range(3)})
            .withColumn("fingerprint", F.lit(fingerprints[year]).cast("long"))
            .drop("cuts")
            .write.mode("overwrite")
            .parquet(f"{cuts_dir}/loaded_year={year}")
        )
        loaded_years.append(year)

    if not loaded_years:
        return spark.createDataFrame([], CUTS_SCHEMA)
    return cuts_reader.parquet(cuts_dir).to(StructType.fromDDL(CUTS_SCHEMA))


def read_yearly_summary(
    spark: SparkSession, store_dir: str, year: int | None = None
) -> DataFrame:
    """Read the commune summary as of a loaded year, defaulting to the latest."""
    loaded_years = list_committed_versions(spark, f"{store_dir}/cuts", "loaded_year")
    year = max(loaded_years, default=None) if year is None else year
    if year not in loaded_years:
        raise ValueError(f"The store {store_dir} holds only the years {loaded_years}.")
    return summarise_totals(
        spark.read.parquet(f"{store_dir}/summary/loaded_year={year}")
    )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revision feed into the export and return one current row per commune and year."""
    export = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    revisions = spark.read.parquet(f"{data_dir}/commune_revisions.parquet")
    return load_revisions(export, revisions, new_work_dir(spark, "current-rows"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each row, with its validity period and changed columns."""
    revisions = spark.read.parquet(f"{data_dir}/commune_revisions.parquet")
    return load_history(revisions, new_work_dir(spark, "history")).select(
        "revision_id",
        *KEY,
        F.col("version_no").alias("version"),
        "valid_from",
        "valid_to",
        "withdrawn",
        "changed_columns",
    )


def refresh_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sector counts and top sector before and after the revisions."""
    export = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    revisions = spark.read.parquet(f"{data_dir}/commune_revisions.parquet")
    return load_sector_counts(export, revisions, new_work_dir(spark, "sector-counts"))


def append_year_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load years incrementally into a commune summary and return the quantile cuts after each."""
    rows = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    return load_years(rows, new_work_dir(spark, "yearly-summary"))
