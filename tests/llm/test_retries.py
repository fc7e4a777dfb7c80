"""Tests that retrying a partially completed Spark task does not change job results."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from wattlas.llm import languages, near_duplicates, token_files, warc

JOBS = [
    corpus_pipeline.run,
    languages.document_languages,
    near_duplicates.embedding_duplicates,
    token_files.token_round_trip,
    warc.warc_round_trip,
]


def fail_first_attempt(map_batches, failures_dir):
    """Wrap a batch map method so each task's first attempt fails after yielding one batch."""

    def map_with_failure(df, func, schema):
        def inject_failure(batches):
            task_context = TaskContext.get()
            for batch in func(batches):
                yield batch
                if task_context.attemptNumber() == 0:
                    (failures_dir / str(task_context.taskAttemptId())).touch()
                    raise OSError("This failure is made up for the test.")

        return map_batches(df, inject_failure, schema)

    return map_with_failure


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_results(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    expected = Counter(job(spark, sample_dir).collect())
    df_class = type(spark.range(0))
    for name in "mapInArrow", "mapInPandas":
        monkeypatch.setattr(
            df_class, name, fail_first_attempt(getattr(df_class, name), tmp_path)
        )

    actual = Counter(job(spark, sample_dir).collect())

    assert list(tmp_path.iterdir())
    assert actual == expected
