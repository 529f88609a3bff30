"""Read and write WARC archives, one file per task.

Tasks stream files through PyArrow, so archives can be on any filesystem that PyArrow can access from the
executors: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staycast.llm.warc_records import (
    MAX_RECORD_BYTES,
    WarcRecord,
    encode_record,
    read_records,
    parse_header_int,
)
from staycast.operators.joins import Lookup
from staycast.sources.files import SharedPath
from staycast.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3

_RECORD_ID_PREFIX = "<urn:staycast:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1 << 10

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one record per row to a directory with no existing archives; return each ``file`` and its ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the lowest ``page_id`` gets a response record and the others get revisit records.
    Rows tied for the lowest ID and rows with a null ID are written as responses. Null URLs are omitted;
    spaces and control characters in URLs are percent-encoded.

    Each file is written to a temporary path and renamed on completion, so task retries do not duplicate records.
    """
    output_path = SharedPath(pages_df.sparkSession, out_dir)
    if output_path.names("part-"):
        raise FileExistsError(f"{out_dir} holds archives already")
    output_uri = output_path.uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    duplicates_df = (
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records_df = Lookup.stored(duplicates_df).attach(payloads_df, ["digest"], "left")
    records_df = records_df.select(
        _build_record_id("page_id").alias("record_id"),
        F.when(F.expr("page_id > original"), _build_record_id("original")).alias(
            "refers_to"
        ),
        *("url", "digest", "payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (fs, path), n_records = (
            TaskContext.get(),
            FileSystem.from_uri(output_uri),
            0,
        )
        filename = f"part-{task.partitionId():06d}.warc.gz"
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for page in batch.to_pylist():
                    archive.write(
                        encode_record(
                            *_build_headers_and_block(date, **page), compression_level
                        )
                    )
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"file": [f"{output_uri}/{filename}"], "n_records": [n_records]}
        )

    return materialize(
        records_df.mapInArrow(write_partition, "file string, n_records bigint")
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list the ``*.warc.gz`` files in a directory, returning their URIs in a ``file`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return reader.load(archive_dir).select(F.col("_metadata.file_path").alias("file"))


def read_warc(
    files_df: DataFrame,
    with_payload: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read one row per record from the archive URIs in the ``file`` column, skipping null URIs.

    Lengths and digests are validated. An invalid record, a corrupt section of a file or a record larger
    than ``max_record_bytes`` yields a row with an error code in ``problem``. A revisit record has a null
    ``payload`` but reports the ``payload_digest`` and ``payload_bytes`` of the record it ``refers_to``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_uri in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            fs, path = FileSystem.from_uri(file_uri)
            with fs.open_input_file(path) as archive:
                for record in read_records(archive, max_record_bytes):
                    rows.append(_record_to_row(file_uri, record, with_payload))
                    buffered_bytes += _HEADER_BYTES + len(rows[-1]["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files_df = files_df.select("file").dropna()
    return files_df.repartitionByRange(max(files_df.count(), 1), "file").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_id(record_id: str) -> Column:
    """Extract the page ID from a record ID generated by :func:`write_warc`."""
    return F.regexp_extract(record_id, f"^{_RECORD_ID_PREFIX}([^:]*):", 1).try_cast(
        "long"
    )


def _build_record_id(page_id_col: str) -> Column:
    page_id = F.coalesce(F.col(page_id_col).cast("string"), F.lit(""))
    return F.concat(
        F.lit(_RECORD_ID_PREFIX),
        page_id,
        F.lit(":"),
        F.substring("digest", 1, 16),
        F.lit(">"),
    )


def _build_headers_and_block(
    date: str,
    record_id: str,
    refers_to: str | None,
    url: str | None,
    digest: str,
    payload: bytes,
) -> tuple[dict[str, str | None], bytes]:
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    return headers, http_header if refers_to else http_header + payload


def _record_to_row(file_uri: str, record: WarcRecord, with_payload: bool) -> dict:
    content_length = parse_header_int(record.http_headers.get("content-length"))
    return {
        "file": file_uri,
        "offset": record.offset,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "date": record.headers.get("warc-date"),
        "payload_digest": record.headers.get("warc-payload-digest"),
        "payload_bytes": (
            content_length if record.payload is None else len(record.payload)
        ),
        "payload": record.payload if with_payload else None,
        "problem": record.problem,
    }
