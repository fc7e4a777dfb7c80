"""Tests that each pipeline stage transforms its input and passes its full output downstream."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wattlas.llm.batches import with_small_batches

BENCHMARK_TEXT = generate_text(1000, 40)
CLEAN_DOCS = [(i, generate_text(i)) for i in range(60)]
CLEAN_DOCS += [(None, generate_text(60), None, None), (61, generate_text(61, 20_000))]
# The token and the low-quality texts are synthetic test data.
SECRET_DOC = (
    62,
    generate_text(62) + ' token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"',
)
LOW_QUALITY_DOCS = [
    (70, generate_text(70).upper()),
    (71, None),
    (72, ""),
    (1, "$$$ " * 100),
]
DUPLICATE_DOCS = [
    (80, generate_text(0)),
    CLEAN_DOCS[2],
    (81, f"{generate_text(61, 20_000)} ther"),
]
CONTAMINATED_DOC = (90, f"{generate_text(90)} {BENCHMARK_TEXT} {generate_text(91)}")


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(i, 1, 0) for i in range(2, 60)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_outputs_expected_rows(spark, tables, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                SECRET_DOC,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
            ],
        )
    )
    docs.write.parquet(f"{tables}/documents.parquet")

    original_conf = spark.conf.getAll

    pieces = corpus_pipeline.run(spark, tables, f"{tmp_path}/stages")

    redacted = (62, generate_text(62) + ' token = "<secret>"')
    extra_docs_by_stage = [
        [SECRET_DOC, *DUPLICATE_DOCS, CONTAMINATED_DOC],
        [SECRET_DOC, CONTAMINATED_DOC],
        [SECRET_DOC],
        [redacted],
    ]
    for (name, _), extra_docs in zip(corpus_pipeline.STAGES, extra_docs_by_stage):
        actual = spark.read.parquet(f"{tmp_path}/stages/*/{name}/*")
        expected = with_conflicting_columns(documents(spark, CLEAN_DOCS + extra_docs))
        assert actual.dtypes == docs.dtypes
        assert Counter(actual.collect()) == Counter(expected.collect())
    assert {row.doc_id for row in pieces.collect()} == {
        row[0] for row in [*CLEAN_DOCS, SECRET_DOC]
    }
    assert spark.conf.getAll == original_conf


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter(docs.doc_id > 0)

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        # Deliberately fail mid-write on the first attempt.
        return docs.filter(F.assert_true(docs.doc_id * (len(calls) - 2) > 0).isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    documents(spark, CLEAN_DOCS[:3]).write.parquet(f"{tables}/documents.parquet")
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, tables, f"{tmp_path}/stages")

    assert corpus_pipeline.run(spark, tables, f"{tmp_path}/stages").count() == 2
    assert calls == ["first", "second", "second"]
    documents(spark, CLEAN_DOCS[3:5]).write.mode("append").parquet(
        f"{tables}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, tables, f"{tmp_path}/stages").count() == 4


def test_batch_size_limit_applies_only_to_returned_dataframe(spark):
    docs = documents(spark, CLEAN_DOCS[:60], partitions=1)

    def get_batch_sizes(df):
        sizes = df.mapInArrow(
            lambda it: (pa.record_batch({"n": [len(b)]}) for b in it), "n long"
        )
        return [row.n for row in sizes.collect()]

    assert max(get_batch_sizes(with_small_batches(docs, max_bytes=4000))) < 10
    assert get_batch_sizes(docs) == [60]


def test_empty_corpus_returns_no_rows(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")

    assert corpus_pipeline.run(spark, tables).collect() == []
