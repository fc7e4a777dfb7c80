"""Tests for Hadoop-to-Arrow URI translation, early scheme validation and atomic writes."""

import pytest

from tests.llm.corpus import documents
from wattlas.llm import files, token_files, warc


@pytest.mark.parametrize(
    ("hadoop_path", "uri"),
    [
        ("file:/data/my é%20", "file:/data/my%20%C3%A9%2520"),
        ("hdfs://name:8020/a", "hdfs://name:8020/a"),
        ("s3a://bucket/a.blob.core.b", "s3://bucket/a.blob.core.b"),
        ("S3N://bucket/a", "s3://bucket/a"),
        ("gs://bucket/a", "gs://bucket/a"),
        ("wasbs://box@acct.blob.core.example/a", "abfss://box@acct.dfs.core.example/a"),
    ],
)
def test_schemes_are_translated(hadoop_path, uri):
    assert files.to_arrow_uri(hadoop_path) == uri


def test_unsupported_schemes_are_rejected_before_reading_input(spark):
    jobs = [
        lambda path: warc.write_archives(documents(spark, []), path),
        lambda path: warc.read_archives(spark, path),
        lambda path: token_files.write_token_files(
            documents(spark, []), "none.json", path
        ),
        lambda path: token_files.read_token_files(spark, path),
    ]
    for job in jobs:
        with pytest.raises(ValueError, match="Tasks cannot open ftp:"):
            job("ftp://files.example/corpus")


def test_new_file_is_written_atomically(tmp_path):
    with pytest.raises(InterruptedError), files.new_file(
        f"file:{tmp_path}", "a.gz"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "a.gz").exists()

    with files.new_file(f"file:{tmp_path}", "a.gz") as file:
        file.write(b"whole")
    assert files.open_file(f"file:{tmp_path}/a.gz").read() == b"whole"
