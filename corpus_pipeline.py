"""Turn a table of documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--work-dir FOLDER]

TABLES is a directory with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
The TOKENIZER_DIR environment variable must point to the directory with ``byte_bpe_50k.json``.

Each stage processes the full output of the previous one. All but the last preserve the input
schema, including any extra columns. Empty input produces empty output.
"""

import argparse
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.llm import (
    credentials,
    decontamination,
    near_duplicates,
    packing,
    perplexity,
)
from wattlas.llm.batches import with_small_batches
from wattlas.sources.storage import glob_paths, new_work_dir

INPUT_TABLES = ["documents", "labels", "benchmark"]


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and texts above their language's perplexity threshold.

    Duplicate rows are kept or dropped together. Rows are not dropped for having a null id, a null
    language, or a language with no trusted reference text.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return perplexity.drop_low_quality(with_small_batches(docs), labels)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster (nulls last).

    SimHash fingerprints of three-word shingles match within a Hamming distance of three. Null and
    empty texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(
        with_small_batches(docs), shingle_words=3, radius=3
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept.

    Duplicate rows are kept or dropped together, even if their id is null.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(with_small_batches(docs), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder tag, without dropping any rows.

    Rows without secrets, including null and empty texts, are unchanged. A null source is treated
    as an empty path, and duplicate rows are redacted identically.
    """
    forest = credentials.train_forest(credentials.generate_synthetic_findings(spark))
    return credentials.redact_secrets(with_small_batches(docs), forest)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences; return each piece with its position and token ids.

    A null or empty text yields only the separator token. Duplicate rows are each packed.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.list_pieces(
        packing.pack_sequences(with_small_batches(docs), tokenizer_path)
    )


STAGES = [
    ("quality_classifier", keep_fluent),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each stage's output to shared storage.

    Reusing the ``work_dir`` of an earlier run skips stages already completed on the same input.
    Each stage attempt writes to its own directory, so no output is ever overwritten.
    """
    if work_dir:
        work_dir = f"{work_dir}/input-{input_fingerprint(spark, sf_dir)}"
    work_dir = work_dir or new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if success_markers := glob_paths(spark, f"{work_dir}/{name}/*/_SUCCESS"):
            stage_dir = min(success_markers).removesuffix("/_SUCCESS")
        else:
            stage_dir = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    parser.add_argument(
        "--work-dir", help="shared folder in which a stopped run can be resumed"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.tables, args.work_dir).write.parquet(args.output)
