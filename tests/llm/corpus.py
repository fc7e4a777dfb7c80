"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "en er ch sch ei ung keit ü ä zu ge ver".split(),
    "nl": "en er ij oe aa ge ver sch lijk heid ui te".split(),
    "fr": "é è eau eux oi ment le ou que ai ç tre".split(),
    "es": "ción ñ os as do que ra ll ue mente í ja".split(),
    "pt": "ção nh os as do que ra lh ão mente í ei".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the jobs use internally.
CONFLICTING_COLUMNS = """
    component_id count doc_key first fingerprint held_out host kept key key_salt label lang_pred
    node path payload perplexity rank row rule scan score spans text_hash verdict
""".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic synthetic text from a language's syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        {
            "lang": "en",
            "source": "web",
            "n_chars": None if row[1] is None else len(row[1]),
        }
        | dict(zip(DOCUMENT_SCHEMA.names, row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for every name that could collide with a job's internal columns."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def reference_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
