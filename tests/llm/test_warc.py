import base64
import gzip
import hashlib
import io
import random
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest

from staycast.llm.reports import warc_round_trip
from staycast.llm.warc import list_archives, extract_page_id, read_warc, write_warc
from staycast.llm.warc_records import encode_record, read_records
from tests.llm.support import collect_sorted, with_clashing_columns
from tests.support import assert_same_rows

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
EDGE_CASE_PAGES = [
    (5, "http://a.net/", WARC_LIKE_PAYLOAD),
    (-3, "http://a.net/é x\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    *(
        (n, None, html)
        for n, html in enumerate(
            [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "y" * 9_000_000], 6
        )
    ),
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def assert_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{data_dir}/pages.parquet"))
        expected = connection.sql(
            (files("staycast.llm") / "sql" / "warc_round_trip.sql").read_text()
        ).to_arrow_table()
    assert_same_rows(warc_round_trip(spark, data_dir), expected)


def resource(payload):
    return encode_record({"WARC-Type": "resource"}, payload, 6)


def make_corrupted_record(old, new):
    """Return a deliberately corrupted WARC record inside a valid gzip member."""
    return gzip.compress(gzip.decompress(resource(b"hello")).replace(old, new))


def test_sample_round_trip_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_edge_case_round_trip_matches_sql(spark, tmp_path, no_broadcasts):
    pages(spark, EDGE_CASE_PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(spark, str(tmp_path))


def test_round_trip_preserves_payloads(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    write_warc(pages(spark, EDGE_CASE_PAGES), archive_dir)
    rows = collect_sorted(
        read_warc(list_archives(spark, archive_dir)).select(
            extract_page_id("record_id").alias("id"), "*"
        )
    )
    payloads_by_id = {row["record_id"]: row["payload"] for row in rows}
    expected = [(html or "").encode() for _, _, html in sorted(EDGE_CASE_PAGES)]
    assert [
        payloads_by_id[row["refers_to"] or row["record_id"]] for row in rows
    ] == expected
    assert [row["url"] for row in rows[:3]] == [
        "http://a.net/é%20x%0D%0AWARC-Type:%20revisit",
        "http://a.net/",
        None,
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, EDGE_CASE_PAGES), archive_dir)


def test_handles_null_and_duplicate_ids_and_empty_input(spark, tmp_path):
    archives_df = write_warc(
        pages(spark, [(n, "u", "x" * 100) for n in (None, 1, 1, 2, 2)]),
        str(tmp_path / "some"),
    )
    rows = collect_sorted(
        read_warc(archives_df)
        .select(extract_page_id("record_id"), extract_page_id("refers_to"))
        .toDF("id", "to")
    )
    assert [tuple(row.values()) for row in rows] == [
        (None, None),
        (1, None),
        (1, None),
        (2, 1),
        (2, 1),
    ]
    assert read_warc(write_warc(pages(spark, []), str(tmp_path / "none"))).isEmpty()


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_corrupted_record(b"hello", b"jello"), "bad_block_digest"),
        (make_corrupted_record(b"Length: 5", b"Length: 4"), "bad_length"),
        (make_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "bad_header"),
        (
            make_corrupted_record(
                b"resource", b"resource\r\nWARC-Payload-Digest: sha256:00"
            ),
            "bad_payload_digest",
        ),
        (resource(b"hello")[:-8] + bytes(8), "bad_gzip"),
        (b"junk" * 10_000, "bad_gzip"),
        (resource(bytes(1_000_000)), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_invalid_record(damaged, problem):
    payload = random.Random(0).randbytes(100_000)
    valid_record = resource(payload)
    records = read_records(
        io.BytesIO(valid_record + damaged + valid_record), max_record_bytes=200_000
    )
    expected = [
        (0, None),
        (len(valid_record), problem),
        (len(valid_record + damaged), None),
    ]
    assert [
        (r.offset, r.problem) for r in records if r.problem or r.payload == payload
    ] == expected


def test_accepts_base32_sha1_digest_and_flags_truncated_archive():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    sha1_record = make_corrupted_record(
        b"resource", b"resource\r\nWARC-Payload-Digest:\r\n sha1:" + digest
    )
    assert [
        record.problem
        for record in read_records(io.BytesIO(sha1_record + sha1_record[:-9]))
    ] == [None, "truncated"]
