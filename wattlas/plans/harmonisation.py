"""Load export files by header name, regardless of column order.

The default loader maps fields by position, so it misreads files in which a publisher has moved or
added a column. This job handles that schema drift by reading each file's header, reordering its
fields and writing the canonical layout that both analyses read. Each data line is assigned the
first outcome that applies:

- ``bad_header``: its file's header is missing one of the 41 required columns.
- ``rejected``: it has unbalanced quotes, its field count differs from the header's, or its year
  or a measure is not numeric.
- ``incomplete``: one of the 41 fields is missing.
- ``kept``: it is written to the clean folder.

One scan extracts the headers, and a second parses each line in the task that reads it. Only the 41
fields are stored, plus the raw text of quarantined lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.functions.skew import salted_join
from wattlas.schema import EXPORT_SCHEMA, FIELDS, HEADER_NAMES, MEASURES, is_complete
from wattlas.sources.delimited import (
    BALANCED_QUOTES_PATTERN,
    CSV_OPTIONS,
    parse_header,
    parse_lines,
    split_raw_fields,
    read_lines,
    materialize_with_line_numbers,
)
from wattlas.sources.storage import (
    ensure_checkpoint_dir,
    new_work_dir,
    published_together,
)


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column count, ``n_names``, and the ``positions`` of the 41 fields.

    Each position is the 1-based index of the first exact header match, or 0 if there is none.
    """
    column_names = parse_header(F.col("line_text"))
    if "line_no" in lines.schema["place"].dataType.names:
        candidates = lines.filter(F.col("place.line_no") == 1)
        header = F.min(column_names)
    else:
        candidates = lines.filter(F.col("place.split_start") == 0)
        header = parse_header(F.min_by("line_text", "place.row_id"))
    positions = F.transform(
        F.lit(HEADER_NAMES[: len(FIELDS)]),
        lambda name: F.array_position("names", name).cast("int"),
    )
    return (
        candidates.groupBy("place.file_name")
        .agg(header.alias("names"))
        .select(
            "file_name", F.size("names").alias("n_names"), positions.alias("positions")
        )
    )


def reorder_fields(line: Column) -> Column:
    """Rewrite a line in the canonical export layout using its ``n_names`` and ``positions``.

    Field quoting is preserved and geometry is left empty. A line that does not match its header
    becomes an empty string, which the loader rejects. Lines in the canonical layout are unchanged.
    """
    expected_order = F.lit(list(range(1, len(FIELDS) + 1)))
    is_canonical = (F.col("n_names") == len(EXPORT_SCHEMA)) & (
        F.col("positions") == expected_order
    )

    def reorder(fields: Column) -> Column:
        selected = F.transform(
            "positions", lambda position: F.get(fields, position - 1)
        )
        return F.when(
            F.size(fields) == F.col("n_names"), F.concat_ws(";", selected, F.lit(";"))
        )

    # Wrap the split in a single-element array so it runs once per line instead of once per field.
    reordered = F.transform(F.array(split_raw_fields(line)), reorder)[0]
    rewritten = F.when(is_canonical, line).when(
        line.rlike(BALANCED_QUOTES_PATTERN), reordered
    )
    return F.coalesce(rewritten, F.lit(""))


def run_harmonisation(
    spark: SparkSession, export_path: str, output_dir: str, input_format: str = "text"
) -> DataFrame:
    """Load exports in any layout; return each line's source position, ``outcome`` and 41 fields.

    Kept rows are written to the headerless ``clean`` folder that both analyses read. All other
    lines are written unchanged to ``quarantine`` with their source position and outcome. Both
    folders are published together and overwrite those of an earlier run.

    All other columns, including geometry, are optional and ignored. All fields are null for
    ``rejected`` and ``bad_header`` lines. For table input, the source position includes
    ``line_id``.
    """
    ensure_checkpoint_dir(spark)
    outputs = [f"{output_dir}/clean", f"{output_dir}/quarantine"]
    with published_together(spark, export_path, outputs) as (clean_dir, quarantine_dir):
        lines = read_lines(spark, export_path, input_format, with_line_id=True)
        id_cols = ["line_id"] if "line_id" in lines.columns else []
        layouts = infer_file_layouts(lines).checkpoint()

        lines = lines.withColumn("file_name", F.col("place.file_name"))
        has_valid_header = F.coalesce(F.array_min("positions") > 0, F.lit(False))
        canonical_line = F.when(
            has_valid_header, reorder_fields(F.col("line_text"))
        ).otherwise("")
        # The explode below stops Catalyst from inlining the rewrite into every parser check.
        rewritten = salted_join(
            lines, layouts, ["file_name"], ["place"], "left", layouts.count()
        )
        rewritten = rewritten.select(
            "place",
            *id_cols,
            has_valid_header.alias("has_all_names"),
            F.col("line_text").alias("original"),
            F.explode(F.array(canonical_line)).alias("line_text"),
        )

        outcome = (
            F.when(~F.col("has_all_names"), "bad_header")
            .when(F.col("rejection").isNotNull(), "rejected")
            .when(~is_complete(), "incomplete")
            .otherwise("kept")
        )
        is_kept = F.col("outcome") == "kept"
        validated = (
            parse_lines(
                rewritten, EXPORT_SCHEMA, keep=[*id_cols, "has_all_names", "original"]
            )
            .withColumn("outcome", outcome)
            .withColumns({name: F.nanvl(name, F.lit(None)) for name in MEASURES})
            .withColumn("line_text", F.when(~is_kept, F.col("original")))
            .select("place", *id_cols, "outcome", "line_text", *FIELDS)
        )
        audit_log = materialize_with_line_numbers(validated).filter(
            F.col("line_no") > 1
        )

        audit_log.filter(is_kept).select(*FIELDS).write.options(**CSV_OPTIONS).csv(
            clean_dir
        )
        audit_log.filter(~is_kept).drop(*FIELDS).write.parquet(quarantine_dir)
    return audit_log.drop("line_text")


def harmonise_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export by header name and return each line's outcome and typed fields."""
    output_dir = new_work_dir(spark, "harmonisation")
    audit_log = run_harmonisation(
        spark, f"{data_dir}/export_lines.parquet", output_dir, "parquet"
    )
    return audit_log.drop("file_name", "line_no")
