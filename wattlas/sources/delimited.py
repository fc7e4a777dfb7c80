"""Load and validate semicolon-delimited input files, accounting for every line.

*Export* files have a header line and 43 nullable fields. *Prepared* files have no header and 41
required fields. Both arrive either as a directory of text files or as a Parquet table of lines
(``file_name``, ``line_no``, ``line_text``), as specified by ``input_format``.

Spark's CSV reader is too permissive for validation: it skips empty lines, closes unterminated
quotes and parses ``Inf`` or ``1d`` as numbers. Lines are therefore read as text and validated
first. Valid lines are parsed with ``from_csv``, and the rest are quarantined with a reason.

The input is scanned once: a job parses it, materializes the columns it needs, and derives line
numbers from the materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlas.functions.skew import salted_join
from wattlas.schema import (
    EXPORT_SCHEMA,
    FIELDS,
    LINE_SCHEMA,
    MEASURES,
    PREPARED_SCHEMA,
    TEXT_FIELDS,
)
from wattlas.sources.storage import folder_depth, new_work_dir

# The only escape sequence is a doubled quote. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FIRST_HEADER_FIELD = "Année"
NULL_VALUES = ["", "NaN"]

# Atomic and possessive groups never backtrack, so a long geometry cannot overflow the stack.
FIELD_PATTERN = r'(?>(?:"[^"]*")++|(?!")[^;]*)'
BALANCED_QUOTES_PATTERN = rf"\A{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+\z"
YEAR_PATTERN = r"\A\d{1,9}\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Fast path: nearly all lines contain only plain decimals, which are guaranteed to be finite. A
# single regex accepts those lines, and only the rest are validated field by field.
PLAIN_NUMBER_PATTERN = r"-?\d{1,30}(?:\.\d+)?"
TEXT_FIELDS_PATTERN = rf"(?:;{FIELD_PATTERN}){{{len(TEXT_FIELDS)}}}+"
NON_EMPTY_TEXT_FIELDS_PATTERN = rf'(?:;(?!;|"";){FIELD_PATTERN}){{{len(TEXT_FIELDS)}}}+'
PLAIN_EXPORT_LINE_PATTERN = rf"\A\d{{0,9}}{TEXT_FIELDS_PATTERN}(?:;(?:{PLAIN_NUMBER_PATTERN})?+){{{len(MEASURES)}}}+;{FIELD_PATTERN};{FIELD_PATTERN}\z"
PLAIN_PREPARED_LINE_PATTERN = rf"\A\d{{1,9}}{NON_EMPTY_TEXT_FIELDS_PATTERN}(?:;{PLAIN_NUMBER_PATTERN}){{{len(MEASURES)}}}+(?:;{FIELD_PATTERN})*+\z"

# For scale, 100 TB of text is about 800,000 splits of 128 MB.
MAX_BROADCAST_SPLITS = 2_000_000

INPUT_FORMATS = ["text", "parquet"]
# The magic number of a Parquet file, and the byte that always follows it.
PARQUET_MAGIC_PREFIX = "PAR1\x15"


class RejectedLineError(ValueError):
    """Raised in strict mode when an input line fails validation."""


class HeaderMismatchError(ValueError):
    """Raised in strict mode when a file's header does not match the expected header."""


def read_lines(
    spark: SparkSession,
    path: str,
    input_format: str = "text",
    with_line_id: bool = False,
) -> DataFrame:
    """Read text files or a Parquet table of lines into ``place`` and ``line_text`` columns.

    ``with_line_id`` also keeps the ``line_id`` column if the table has one.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"The input format must be one of {INPUT_FORMATS}, not {input_format!r}."
        )
    if input_format == "parquet":
        lines_df = (
            spark.read if with_line_id else spark.read.schema(LINE_SCHEMA)
        ).parquet(path)
        id_cols = ["line_id"] if "line_id" in lines_df.columns else []
        return lines_df.select(
            F.struct("file_name", "line_no").alias("place"), *id_cols, "line_text"
        )
    text_df = spark.read.text(path, recursiveFileLookup=True).select(
        "value", "_metadata"
    )
    return with_line_position(text_df, path)


def with_line_position(text: DataFrame, path: str) -> DataFrame:
    """Add each line's position, ``place``, to a text scan of ``path`` (``value``, ``_metadata``).

    File names are relative to the input directory. A task cannot know the line numbers of its
    split, so ``place`` holds the split offset and a row ID, which
    ``materialize_with_line_numbers`` converts to a line number.
    """
    prefix_pattern = (
        rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{folder_depth(text.sparkSession, path)}}}/"
    )
    # Spark's URI-encoded paths contain literal plus signs, which must not decode to spaces.
    encoded_path = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    line_position = F.struct(
        F.url_decode(F.regexp_replace(encoded_path, prefix_pattern, "")).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    format_error = F.raise_error(
        F.format_string("%s is Parquet, not text.", "_metadata.file_path")
    )
    line = F.when(
        F.col("value").startswith(PARQUET_MAGIC_PREFIX), format_error
    ).otherwise(F.col("value"))
    return text.select(line_position.alias("place"), line.alias("line_text"))


def materialize_with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Materialize rows in a work directory, replacing ``place`` with ``file_name`` and ``line_no``.

    Large files stay split across tasks. Row IDs are consecutive within a split, so per-split row
    counts give the offset from row ID to line number. The input must not have been filtered.
    """
    spark = lines_df.sparkSession
    work_dir = new_work_dir(spark, "lines")
    columns = [name for name in lines_df.columns if name != "place"]
    flat_df = lines_df.select("place.*", *columns)
    flat_df.write.parquet(work_dir)
    materialized_df = spark.read.schema(flat_df.schema).parquet(work_dir)
    if "line_no" in materialized_df.columns:
        return materialized_df

    split_keys = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    first_line_no = F.sum("n_lines").over(file_window) - F.col("n_lines") + 1
    offsets_df = (
        materialized_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.min("row_id").alias("first_id"))
        .select(*split_keys, (first_line_no - F.col("first_id")).alias("shift"))
        .checkpoint()
    )
    if offsets_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return materialized_df.join(offsets_df, split_keys).select(
        "file_name", line_no, *columns
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line with balanced quotes into an array of raw fields, keeping their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(rf"\G({FIELD_PATTERN});"), 1
    )


def split_fields(line: Column) -> Column:
    """Split a line with balanced quotes into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(split_raw_fields(line), unquote)


def parse_header(line: Column) -> Column:
    """Parse a header into names, stripping any BOM. Unbalanced quotes yield an empty array."""
    header = F.regexp_replace(line, r"\A\uFEFF", "")
    return F.when(
        header.rlike(BALANCED_QUOTES_PATTERN), split_fields(header)
    ).otherwise(F.array())


def is_number(text: Column) -> Column:
    """Check whether a string is a finite decimal number, with an optional exponent."""
    return text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < float("inf"))


def get_rejection_reason(schema: StructType) -> Column:
    """Validate ``line_text`` against the export or prepared schema and return the first error.

    The result is a struct of ``reason`` and ``column_name``, or null for a valid line.
    """
    line = F.col("line_text")
    fields = split_fields(line)
    is_export = schema == EXPORT_SCHEMA

    def build_error(reason: str, position: Column | None = None) -> Column:
        column_name = (
            F.lit(None).cast("string") if position is None else F.lit(FIELDS)[position]
        )
        return F.struct(F.lit(reason).alias("reason"), column_name.alias("column_name"))

    def validate_field(text: Column, position: Column) -> Column:
        is_measure = position > len(TEXT_FIELDS)
        is_parsable = (
            is_number(text) | (text == "NaN") if is_export else is_number(text)
        )
        is_bad_number = ((position == 0) & ~text.rlike(YEAR_PATTERN)) | (
            is_measure & ~is_parsable
        )
        empty_error = None if is_export else build_error("empty_field", position)
        return F.when(text == "", empty_error).when(
            is_bad_number, build_error("bad_number", position)
        )

    # Prepared files may have extra trailing fields, which are ignored.
    has_wrong_count = (
        F.size(fields) != len(schema) if is_export else F.size(fields) < len(schema)
    )
    field_errors = F.array_compact(
        F.transform(F.slice(fields, 1, len(FIELDS)), validate_field)
    )
    return (
        F.when(
            line.rlike(
                PLAIN_EXPORT_LINE_PATTERN if is_export else PLAIN_PREPARED_LINE_PATTERN
            ),
            None,
        )
        .when(line == "", build_error("empty_line"))
        .when(~line.rlike(BALANCED_QUOTES_PATTERN), build_error("quoting"))
        .when(has_wrong_count, build_error("field_count"))
        .otherwise(F.get(field_errors, 0))
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into typed fields or a ``rejection``, passing through ``place`` and ``keep``.

    A rejection is a struct of the reason, the invalid column's name and the raw line.
    """
    is_valid = F.col("reason").isNull()
    details = F.struct("reason", "column_name", "line_text")
    rejection = F.when(~is_valid, details).alias("rejection")
    record = F.from_csv(
        F.when(is_valid, F.col("line_text")), schema.simpleString(), CSV_OPTIONS
    )
    # Generators stop Catalyst from duplicating validation and parsing in downstream filters.
    validated_df = lines_df.select("*", F.inline(F.array(get_rejection_reason(schema))))
    return validated_df.select("place", *keep, rejection, F.inline(F.array(record)))


def quarantine_rejected_lines(
    parsed_df: DataFrame,
    quarantine_dir: str,
    strict: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write rejected lines to ``quarantine_dir`` and return the valid rows.

    The input must have line numbers. With ``strict``, any rejection raises an error after the
    quarantine has been written. The directory must not exist unless another write ``mode`` is
    passed, as a stream does to allow batch retries.
    """
    rejected_df = parsed_df.dropna(subset="rejection").select(
        "file_name", "line_no", "rejection.*"
    )
    rejected_df.write.mode(mode).parquet(quarantine_dir)
    if strict and (line := parsed_df.sparkSession.read.parquet(quarantine_dir).first()):
        raise RejectedLineError(
            f"{line.file_name} has a line rejected as {line.reason}; see {quarantine_dir} for all."
        )
    return parsed_df.where(F.col("rejection").isNull()).drop("rejection", "line_no")


def load_export(
    spark: SparkSession,
    export_path: str,
    quarantine_dir: str,
    input_format: str = "text",
    same_header: bool = False,
    columns: Sequence[str] = tuple(EXPORT_SCHEMA.names),
) -> DataFrame:
    """Load export files into typed rows, converting NaN to null and quarantining invalid lines.

    Fields are mapped by position. With ``same_header``, differing file headers raise an error.
    Every field is validated, but only ``columns`` are materialized and returned. Geometry makes
    up most of an export's size, so jobs that do not need it should exclude it here.
    """
    lines_df = read_lines(spark, export_path, input_format)
    projected_df = parse_lines(lines_df, EXPORT_SCHEMA).select(
        "place", "rejection", *columns
    )
    parsed_df = materialize_with_line_numbers(projected_df)
    if same_header:
        # Header lines fail validation, so their text is available in the rejection struct.
        header = F.ltrim("rejection.line_text", F.lit("\ufeff"))
        headers_df = (
            parsed_df.where(F.col("line_no") == 1)
            .groupBy(header)
            .agg(F.min("file_name"))
        )
        if len(file_names := sorted(name for _, name in headers_df.take(2))) > 1:
            raise ValueError(
                f"The headers of {file_names[0]} and {file_names[1]} differ."
            )
    valid_df = quarantine_rejected_lines(
        parsed_df.where(F.col("line_no") > 1), quarantine_dir
    )
    measures = [name for name in columns if name in MEASURES]
    return valid_df.withColumns({name: F.nanvl(name, F.lit(None)) for name in measures})


def list_rejected_lines(
    spark: SparkSession,
    export_path: str,
    prepared_path: str,
    quarantine_dir: str,
    input_format: str = "text",
) -> DataFrame:
    """Write the rejected export and prepared lines to a new directory and return them."""
    export_df, prepared_df = (
        materialize_with_line_numbers(
            parse_lines(lines_df, schema).select("place", "rejection")
        )
        for lines_df, schema in [
            (read_lines(spark, export_path, input_format), EXPORT_SCHEMA),
            (read_lines(spark, prepared_path, input_format), PREPARED_SCHEMA),
        ]
    )
    rejected_df = (
        export_df.where(F.col("line_no") > 1)
        .withColumn("source", F.lit("export"))
        .unionByName(prepared_df.withColumn("source", F.lit("prepared")))
        .dropna(subset="rejection")
        .select("source", "file_name", "line_no", "rejection.*")
    )
    rejected_df.write.parquet(quarantine_dir)
    return spark.read.schema(rejected_df.schema).parquet(quarantine_dir)


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into typed rows, keeping missing values and geometry."""
    quarantine_dir = new_work_dir(spark, "rejected-export")
    return load_export(
        spark, f"{data_dir}/export_lines.parquet", quarantine_dir, "parquet"
    )


def scan_clean_csv(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load the prepared files into typed rows with no missing values.

    Invalid lines are quarantined. With ``strict``, any invalid line fails the load.
    """
    lines_df = read_lines(spark, f"{data_dir}/prepared_lines.parquet", "parquet")
    parsed_df = materialize_with_line_numbers(parse_lines(lines_df, PREPARED_SCHEMA))
    return quarantine_rejected_lines(
        parsed_df, new_work_dir(spark, "rejected-prepared"), strict
    )


def validate_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid export and prepared lines, with file name, line number and reason."""
    return list_rejected_lines(
        spark,
        f"{data_dir}/export_lines.parquet",
        f"{data_dir}/prepared_lines.parquet",
        new_work_dir(spark, "rejected-lines"),
        "parquet",
    )


def infer_value_type(text: Column) -> Column:
    """Classify a field value as ``missing``, ``integer``, ``decimal`` or ``text``."""
    return (
        F.when(text.isin(NULL_VALUES), "missing")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(is_number(text), "decimal")
        .otherwise("text")
    )


def infer_types(
    spark: SparkSession, export_path: str, input_format: str = "text"
) -> DataFrame:
    """Infer each export column's type from all its values, and count the values by type.

    ``n_text`` reveals non-numeric values in numeric columns, and ``n_zero_led`` counts codes that
    would lose leading zeros in a numeric cast. Integer columns with missing values are inferred
    as double, as in pandas.
    """
    lines_df = materialize_with_line_numbers(
        read_lines(spark, export_path, input_format)
    )
    column_names = EXPORT_SCHEMA.fieldNames()
    line, text = F.col("line_text"), F.col("text")
    values_df = (
        lines_df.where((F.col("line_no") > 1) & line.rlike(BALANCED_QUOTES_PATTERN))
        .select(F.explode(F.array(split_fields(line))).alias("fields"))
        .where(
            (F.size("fields") == len(column_names))
            & (F.get("fields", 0) != FIRST_HEADER_FIELD)
        )
        .select(F.posexplode("fields").alias("position", "text"))
    )

    has_leading_zero = (F.col("kind") == "integer") & text.rlike(r"\A *[+-]?0\d")
    value_types = ["missing", "integer", "decimal", "text"]
    # A placeholder row per position keeps all 43 columns in the result, even with no valid lines.
    positions_df = spark.range(len(column_names)).select(
        F.col("id").cast("int").alias("position")
    )
    counts_df = (
        values_df.withColumn("kind", infer_value_type(text))
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in value_types
            ],
            F.count_if(has_leading_zero).alias("n_zero_led"),
        )
    )

    only_integers = (F.col("n_integer") > 0) & (
        F.col("n_decimal") + F.col("n_missing") == 0
    )
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(only_integers, "bigint")
        .otherwise("double")
    )
    return counts_df.select(
        "position",
        F.lit(column_names)[F.col("position")].alias("column_name"),
        inferred_type.alias("inferred_type"),
        *[f"n_{name}" for name in value_types],
        "n_zero_led",
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type and report which columns contain non-numeric values."""
    return infer_types(spark, f"{data_dir}/export_lines.parquet", "parquet")


def compare_headers(
    spark: SparkSession,
    export_path: str,
    input_format: str = "text",
    strict: bool = False,
) -> DataFrame:
    """Compare each export file's header with the most common header, column by column.

    Ties for the most common header are broken by the lowest file name. A column's ``status`` is
    ``same``, ``absent`` if the header ends before it, ``moved`` if its name is expected elsewhere,
    or ``unknown``. Names are compared exactly, and a header with unbalanced quotes counts as empty.

    ``inferred_type`` and ``n_text`` are computed as in ``infer_types``, but per file, over the
    lines that match that file's header. With ``strict``, any mismatch raises an error.
    """
    lines_df = materialize_with_line_numbers(
        read_lines(spark, export_path, input_format)
    )
    line = F.col("line_text")
    headers_df = (
        lines_df.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min(parse_header(line)).alias("names"))
        .checkpoint()
    )
    most_common = (
        headers_df.groupBy("names")
        .agg(F.count("*").alias("n_files"), F.min("file_name").alias("first_file"))
        .orderBy(F.desc("n_files"), "first_file")
        .first()
    )
    expected_names = F.lit(most_common.names if most_common else []).cast(
        "array<string>"
    )

    header_name = F.col("header_name")
    status = (
        F.when(header_name == F.col("expected_name"), "same")
        .when(header_name.isNull(), "absent")
        .when(F.array_contains(expected_names, header_name), "moved")
        .otherwise("unknown")
    )
    name_pairs = F.arrays_zip(
        F.col("names").alias("found"), expected_names.alias("expected")
    )
    comparison_df = (
        headers_df.select(
            "file_name", F.posexplode(name_pairs).alias("position", "pair")
        )
        .select("file_name", "position", "pair.*")
        .toDF("file_name", "position", "header_name", "expected_name")
        .withColumn("status", status)
    )
    mismatches_df = comparison_df.where(F.col("status") != "same").orderBy(
        "file_name", "position"
    )
    if strict and (mismatch := mismatches_df.first()):
        raise HeaderMismatchError(
            f"Column {mismatch.position} of {mismatch.file_name} is {mismatch.status}: "
            f"found {mismatch.header_name!r}, expected {mismatch.expected_name!r}."
        )

    # Hash the first column name so that each file's layout has a fixed size.
    layouts_df = headers_df.select(
        "file_name",
        F.size("names").alias("n_names"),
        F.sha2(F.get("names", 0), 256).alias("first_name"),
    )
    data_df = lines_df.where(F.col("line_no") > 1)
    is_repeated_header = F.sha2(F.get("fields", 0), 256) == F.col("first_name")
    counts_df = (
        salted_join(
            data_df,
            layouts_df,
            ["file_name"],
            ["line_no"],
            lookup_rows=headers_df.count(),
        )
        .where(line.rlike(BALANCED_QUOTES_PATTERN))
        .withColumn("fields", F.explode(F.array(split_fields(line))))
        .where((F.size("fields") == F.col("n_names")) & ~is_repeated_header)
        .select("file_name", F.posexplode("fields").alias("position", "text"))
        .withColumn("kind", infer_value_type(F.col("text")))
        .groupBy("file_name", "position")
        .agg(
            F.count_if(F.col("kind") == "text").alias("n_text"),
            F.bool_and(F.col("kind") == "integer").alias("only_integers"),
        )
    )

    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(F.col("only_integers"), "bigint")
        .otherwise("double")
    )
    return comparison_df.join(counts_df, ["file_name", "position"], "left").select(
        *comparison_df.columns,
        F.when(header_name.isNotNull(), inferred_type).alias("inferred_type"),
        F.when(header_name.isNotNull(), F.coalesce("n_text", F.lit(0))).alias("n_text"),
    )


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reordered, renamed and missing columns of each export file, with their types."""
    return compare_headers(spark, f"{data_dir}/export_lines.parquet", "parquet")
