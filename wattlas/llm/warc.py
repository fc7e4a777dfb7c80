"""Write web pages to WARC 1.1 archives (ISO 28500), and read archives back into full payloads.

Oversized records are split into a first segment and continuation records, which may be stored in
other files. Duplicate payloads are stored once and referenced by revisit records. The reader uses
Spark aggregations and joins to reassemble segments and resolve revisits, and decodes HTTP chunked
transfer encoding.

Tasks stream the archives instead of loading whole files into memory. After a damaged record,
parsing resumes at the next record.
"""

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattlas.functions.skew import salted_join
from wattlas.llm.files import new_file, open_file, resolve_folder
from wattlas.sources.storage import create_folder, ensure_checkpoint_dir, new_work_dir

# Maps column names to the WARC header fields they are read from. The page ID is an extension field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "page_id": "WARC-Page-ID",
    "url": "WARC-Target-URI",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "origin_id": "WARC-Segment-Origin-ID",
    "segment_number": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}
PAYLOAD_FIELDS = {
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.utf8(),
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*HEADER_FIELDS, "archive"], pa.utf8())
    | {"block": pa.binary()}
    | PAYLOAD_FIELDS
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE
)
CHUNK_START_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")

RECORD_START_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
DAMAGED_RECORD = {"record_type": "damaged", "block": b""}

READ_BYTES = 1 << 14
CHUNK_BYTES = 4096
BATCH_BYTES = 8 << 20


def encode_chunked_response(payload: bytes) -> bytes:
    """Encode a payload as an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(response: bytes) -> bytes | None:
    """Return the HTTP response body with any chunked encoding removed, or None if malformed."""
    headers, separator, body = response.partition(b"\r\n\r\n")
    if not separator:
        return None
    if not CHUNKED_ENCODING_PATTERN.search(headers):
        return body

    chunks, offset = [], 0
    while chunk_header := CHUNK_START_PATTERN.match(body, offset):
        chunk_size = int(chunk_header[1], 16)
        if chunk_size == 0:
            return b"".join(chunks)
        offset = chunk_header.end() + chunk_size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : offset - 2])
    return None


def parse_payload_fields(response: bytes, with_payloads: bool) -> dict:
    """Parse a complete HTTP response into ``PAYLOAD_FIELDS``; all are null if it is malformed."""
    if (payload := extract_response_payload(response)) is None:
        return dict.fromkeys(PAYLOAD_FIELDS)
    return {
        "payload": payload if with_payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def serialise_page_records(
    page: dict, date: str, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record and any continuation records."""

    def make_record_id(capture_id: str, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.UUID(capture_id), str(segment_number)).urn}>"

    is_revisit = page["original"] not in (None, page["capture"])
    block = HTTP_HEAD if is_revisit else encode_chunked_response(page["payload"])
    offsets = [0] if is_revisit else range(0, len(block), segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        is_last = segment_number == len(offsets)
        segment = block[offset:] if is_last else block[offset : offset + segment_bytes]
        if segment_number == 1:
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": f"sha256:{page['digest']}",
                "Content-Type": "application/http;msgtype=response",
            }
        else:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Segment-Origin-ID": make_record_id(page["capture"]),
                "WARC-Segment-Total-Length": len(block) if is_last else None,
            }
        if is_revisit:
            fields["WARC-Profile"] = REVISIT_PROFILE
            fields["WARC-Refers-To"] = make_record_id(page["original"])
        fields |= {
            "WARC-Record-ID": make_record_id(page["capture"], segment_number),
            "WARC-Date": date,
            "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
            "WARC-Segment-Number": segment_number if len(offsets) > 1 else None,
            "Content-Length": len(segment),
        }
        lines = [
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ]
        yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), segment)


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    segment_bytes: int = 16384,
    min_revisit_bytes: int = 100,
) -> int:
    """Write one record per page to a new directory of ``.warc.gz`` files; return the file count.

    The payload is ``html`` encoded as UTF-8. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ``page_id`` is written as a response and the others as
    revisit records. Responses are split into segments of ``segment_bytes``, and each record is
    compressed as a separate gzip member.

    Null ``html`` is written as an empty payload. During deduplication, null IDs sort last and ties
    are broken by a hash. Null IDs and URLs are omitted from the header, and invalid URI characters
    are percent-encoded. Duplicate rows produce duplicate records, extra columns are ignored, and
    empty input produces an empty directory. Each task needs memory for a few copies of its largest
    page. A directory on a file system that tasks cannot open is rejected before any page is read.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    output_dir = resolve_folder(spark, archive_dir)
    create_folder(spark, output_dir)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = (
        pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    first_capture = F.min(F.struct(F.col("page_id").isNull(), "page_id", "capture"))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture["capture"].alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("digest", "original")
        .checkpoint()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        with new_file(output_dir, filename) as archive:
            for page in chain([first_row], rows):
                for record in serialise_page_records(page, date, segment_bytes):
                    archive.write(gzip.compress(record, compresslevel=1, mtime=0))
        yield pa.record_batch({"path": [filename]})

    joined = salted_join(
        captures, originals, ["digest"], ["capture"], "left", originals.count()
    )
    return joined.mapInArrow(write_partition, "path string").count()


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the header lines after a record's version line into a dict with lowercase keys."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, value = line.split(":", 1)
            if name.lower() in fields and name.lower() in (
                "warc-type",
                "warc-record-id",
            ):
                raise ValueError("A header that was cut off runs into the next record.")
            fields[name := name.lower()] = value.strip()
    return fields


def parse_records(chunks: Iterator[bytes], max_bytes: int) -> Iterator[dict]:
    """Yield each record's header fields and ``block``, or ``DAMAGED_RECORD`` for malformed data.

    A record stays in the buffer until it is validated. If it is invalid, scanning resumes right
    after its version line, so an incorrect Content-Length cannot skip subsequent records.
    """
    buffer = bytearray()

    def fill(size: int) -> bool:
        while len(buffer) < size and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return len(buffer) >= size

    while fill(1):
        if not (record_start := RECORD_START_PATTERN.search(buffer)):
            # Keep the trailing bytes, which may contain a partial version line.
            discarded = buffer[:-16]
            del buffer[:-16]
            has_more = fill(len(buffer) + 1)
            if (discarded if has_more else discarded + buffer).strip():
                yield DAMAGED_RECORD
            if not has_more:
                return
            continue
        if buffer[: record_start.start()].strip():
            yield DAMAGED_RECORD
        del buffer[: record_start.end()]

        while not (header_end := HEADER_END_PATTERN.search(buffer)) and fill(
            len(buffer) + 1
        ):
            pass
        try:
            fields = parse_header_fields(
                buffer[: header_end.start()] if header_end else b""
            )
            length = int(fields["content-length"])
        except (ValueError, KeyError):
            yield DAMAGED_RECORD
            continue
        end = header_end.end() + length
        if (
            0 <= length <= max_bytes
            and fill(end + 4)
            and buffer[end : end + 4] == b"\r\n\r\n"
        ):
            record = {
                column: fields.get(name.lower())
                for column, name in HEADER_FIELDS.items()
            }
            yield record | {"block": bytes(buffer[header_end.end() : end])}
            del buffer[: end + 4]
        else:
            yield DAMAGED_RECORD


def decompress_gzip_member(file: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member and seek to its end. Raise zlib.error if it is corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    pending = b""
    while not decompressor.eof:
        if not (data := file.read(READ_BYTES)):
            yield pending
            raise zlib.error("The file ends within a member.")
        # Buffer one chunk so the final chunk is yielded only after the checksum is verified.
        if decompressed := decompressor.decompress(data):
            yield pending
            pending = decompressed
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    yield pending


def read_archive_records(file: BinaryIO, is_compressed: bool) -> Iterator[dict]:
    """Yield the records in an archive, resuming at the next gzip member after a corrupt one."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if not is_compressed:
        yield from parse_records(iter(partial(file.read, READ_BYTES), b""), file_size)
    while is_compressed and (member_start := file.tell()) < file_size:
        try:
            yield from parse_records(decompress_gzip_member(file), sys.maxsize)
        except zlib.error:
            yield DAMAGED_RECORD
            for offset in range(member_start + 1, file_size + READ_BYTES, READ_BYTES):
                file.seek(min(offset, file_size))
                if (magic_index := file.read(READ_BYTES + 2).find(GZIP_MAGIC)) >= 0:
                    file.seek(offset + magic_index)
                    break


def scan_archives(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Stream records from the archives in the ``path`` column, in batches of a few megabytes.

    Unsegmented responses are decoded during the scan. Only segments retain their ``block``.
    """
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        records, n_bytes, was_damaged = [], 0, False
        with io.BufferedReader(open_file(uri), 1 << 20) as file:
            for record in map(
                dict, read_archive_records(file, is_compressed=uri.endswith(".gz"))
            ):
                # Collapse consecutive parse failures into one row per damaged region.
                is_repeat, was_damaged = (
                    was_damaged and record == DAMAGED_RECORD,
                    record == DAMAGED_RECORD,
                )
                if is_repeat:
                    continue
                n_bytes += len(block := record.pop("block"))
                if record.get("segment_number"):
                    record["block"] = block
                elif record["record_type"] == "response":
                    record |= parse_payload_fields(block, with_payloads)
                records.append(record | {"archive": uri})
                if n_bytes > BATCH_BYTES or len(records) == 10_000:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, n_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble each segmented response's ``block`` by ``record_id``; set ``fault`` if invalid.

    Each group holds the distinct segments of one response, so its size is bounded by one page.
    """
    number = F.col("segment_number")
    segment = F.struct(number, "block", "total_length")
    segments = F.col("segments")
    block = F.concat_ws("", segments["block"].cast("array<string>")).cast("binary")
    expected_length = F.element_at(segments, -1)["total_length"]
    fault = (
        F.when(
            segments["segment_number"] != F.sequence(F.lit(1), F.size(segments)),
            "segment_gap",
        )
        .when(expected_length.isNull(), "last_segment_missing")
        .when(expected_length != F.length("block"), "wrong_total_length")
    )
    return (
        records.where(
            F.col("record_type").isin("response", "continuation") & number.isNotNull()
        )
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            F.sort_array(F.collect_set(segment)).alias("segments"),
            F.max("page_id").alias("page_id"),
            F.max("stated_digest").alias("stated_digest"),
        )
        .withColumn("block", block)
        .withColumn("fault", fault)
        .drop("segments")
    )


def read_archives(
    spark: SparkSession, archive_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read a directory of ``.warc`` and ``.warc.gz`` files into one row per response or revisit.

    Each row has ``page_id``, ``url``, ``record_type``, ``archive``, the full ``payload`` with its
    ``payload_bytes`` and SHA-256 ``payload_digest``, and, for revisits, the original page ID in
    ``refers_to``. If a payload cannot be recovered, the payload columns are null and ``fault`` is
    ``segment_gap``, ``last_segment_missing``, ``wrong_total_length``, ``bad_framing``,
    ``wrong_digest`` or ``original_missing``. Continuations with no first segment produce one row
    per response. Each damaged region of a file produces a ``damaged_archive`` row, and reading
    resumes at the next gzip member or version line. Segments are deduplicated, and other record
    types are skipped.

    Spark cannot push column pruning into a Python scan, so set ``with_payloads=False`` when only
    indexing or verifying archives. Decoding and validation still run, but ``payload`` is null.
    """
    work_dir = new_work_dir(spark, "warc-records")
    resolve_folder(spark, archive_dir)
    paths = spark.read.load(
        archive_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    ).select("path")
    numeric_types = {"page_id": "long", "segment_number": "int", "total_length": "long"}
    scan = partial(scan_archives, with_payloads=with_payloads)
    records = paths.mapInArrow(scan, from_arrow_schema(RECORD_SCHEMA)).withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in numeric_types.items()}
    )
    # Stage to Parquet so archives are parsed once and each branch reads only the columns it needs.
    records.write.option("parquet.block.size", 16 << 20).parquet(
        work_dir, compression="zstd"
    )
    records = spark.read.schema(records.schema).parquet(work_dir)

    @F.arrow_udf(from_arrow_schema(pa.schema(PAYLOAD_FIELDS)))
    def decode_responses(responses: pa.Array) -> pa.Array:
        decoded = [
            parse_payload_fields(response.as_py(), with_payloads)
            for response in responses
        ]
        return pa.array(decoded, pa.struct(PAYLOAD_FIELDS))

    id_cols = ["record_id", "page_id", "stated_digest"]
    reassembled = reassemble_segments(records).withColumn(
        "decoded", decode_responses("block")
    )
    record_type = F.col("record_type")
    stated_digest = F.lower("stated_digest")
    unsegmented = records.where(
        (record_type == "response") & F.col("segment_number").isNull()
    )
    is_digest_mismatch = stated_digest.rlike(
        "^sha256:[0-9a-f]{64}$"
    ) & ~stated_digest.endswith(F.col("payload_digest"))
    payload_fault = F.when(F.col("payload_digest").isNull(), "bad_framing").when(
        is_digest_mismatch, "wrong_digest"
    )
    responses = (
        unsegmented.select(*id_cols, *PAYLOAD_FIELDS)
        .unionByName(
            reassembled.select(*id_cols, "decoded.*", "fault"), allowMissingColumns=True
        )
        .select(
            F.col("record_id").alias("source_id"),
            F.col("page_id").alias("source_page_id"),
            *PAYLOAD_FIELDS,
            F.coalesce("fault", payload_fault).alias("fault"),
        )
        .dropDuplicates(["source_id"])
    )

    is_revisit = record_type == "revisit"
    source_id = F.when(is_revisit, F.col("refers_to_id")).otherwise(
        F.coalesce("origin_id", "record_id")
    )
    headers = records.select(
        source_id.alias("source_id"), "page_id", "url", record_type, "archive"
    )
    orphan_continuations = (
        headers.where(record_type == "continuation")
        .dropDuplicates(["source_id"])
        .join(
            records.select(F.col("record_id").alias("source_id")),
            "source_id",
            "left_anti",
        )
    )
    captures = headers.where(record_type.isin("response", "revisit", "damaged"))
    captures = captures.union(orphan_continuations).checkpoint()

    fault = F.coalesce(
        F.when(record_type == "damaged", "damaged_archive"),
        F.col("fault"),
        F.when(F.col("payload_digest").isNull(), "original_missing"),
    )
    return salted_join(
        captures, responses, ["source_id"], ["page_id", "url"], "left"
    ).select(
        "page_id",
        "url",
        record_type,
        "archive",
        *[F.when(fault.isNull(), F.col(name)).alias(name) for name in PAYLOAD_FIELDS],
        F.when(is_revisit, F.col("source_page_id")).alias("refers_to"),
        fault.alias("fault"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each payload's size and digest."""
    archive_dir = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    return read_archives(spark, archive_dir, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )
