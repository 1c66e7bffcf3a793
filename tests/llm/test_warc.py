"""Test WARC archives: lossless round trips, the file format, and byte-range reads. All pages are synthetic."""

import gzip
import hashlib
import io
import re
import shutil
from pathlib import Path

import pyarrow as pa
import pytest

from moodline.llm import queries, queries_sql
from moodline.llm.tables import SCHEMAS
from moodline.llm.warc import (
    bounded_batches,
    coalesce_ranges,
    iter_gzip_members,
    index_archive,
    parse_record,
    write_archive,
)
from tests.llm.corpora import sort_rows, random_text, with_conflicting_columns
from tests.support import assert_same_rows, broadcast_limit, run_sql

AT_THE_LIMIT = "é" * 500
BELOW_THE_LIMIT = "x" * 999
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", AT_THE_LIMIT)
        for page_id in range(30)
    ),
    (30, "http://example.org/a b\r\nWARC-Type: forged", BELOW_THE_LIMIT),
    (31, None, BELOW_THE_LIMIT),
    (32, "", None),
    (33, "http://example.org/é", ""),
    (
        34,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (35, "http://example.org/long", random_text(300_000, 1)),
]


def page_table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pages"])


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = with_conflicting_columns(
        page_table(spark, PAGES), "payload response file refers_to"
    )
    return write_archive(
        pages, str(tmp_path_factory.mktemp("warc") / "with space"), file_bytes=2000
    )


def test_round_trip_preserves_every_page(archive):
    assert sort_rows(archive.read_pages()) == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_filtered_read_returns_matching_records_and_resolves_revisits(archive):
    records = archive.read_records("page_id IN (3, 29, 31)").select(
        "page_id", "url", "record_type", "refers_to"
    )
    assert sorted(records.collect()) == [
        (3, "http://example.org/3", "revisit", 29),
        (29, "http://example.org/29", "response", None),
        (31, "about:blank", "response", None),
    ]
    assert archive.read_pages("page_id = 3").first().html == AT_THE_LIMIT


def test_files_are_standard_gzipped_warc_and_fully_indexed(archive):
    entries = archive.index.orderBy("file", "offset").collect()
    records = []
    for path in Path(archive.folder, "records").glob("*.warc.gz"):
        data, file_entries = path.read_bytes(), [
            entry for entry in entries if entry.file == path.name
        ]
        members = [
            data[entry.offset : entry.offset + entry.length] for entry in file_entries
        ]
        assert b"".join(members) == data and file_entries[-1].offset < 2000
        records += map(gzip.decompress, members)
    headers = [record.partition(b"\r\n\r\n")[0].decode() for record in records]
    assert len(headers) == len(PAGES)
    assert all(
        header.startswith("WARC/1.1\r\n") and header.count("\r\nWARC-Type: ") == 1
        for header in headers
    )
    record_ids, referenced_ids = (
        set(re.findall(f"{name}: (<.*>)", "\n".join(headers)))
        for name in ("Record-ID", "Refers-To")
    )
    assert (
        len(record_ids) == len(PAGES)
        and len(referenced_ids) == 1
        and referenced_ids <= record_ids
    )


def test_corrupted_record_raises(archive):
    entry = archive.index.filter("page_id = 31").first()
    raw = gzip.decompress(
        Path(archive.folder, "records", entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
    )
    # Both records are corrupted on purpose.
    for corrupted in (raw.replace(b"xxxx", b"xxxy"), raw[:-9]):
        with pytest.raises(ValueError):
            parse_record(corrupted)


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    archive = write_archive(page_table(spark, PAGES[:3]), str(tmp_path))
    shutil.copy(
        next((tmp_path / "records").glob("*.gz")),
        tmp_path / "records/part-00000-lost.warc.gz",
    )
    assert archive.read_records().count() == 3


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [
        (0, 10),
        (10, 10),
        (10, 10),
        (25, 5),
        (36, 4),
        (40, 9 << 20),
        (40 + (9 << 20), 1),
    ]
    groups = coalesce_ranges(
        [{"offset": offset, "length": length} for offset, length in ranges],
        max_gap_bytes=5,
    )
    assert [len(group) for group in groups] == [4, 1, 1, 1]


def test_large_payloads_flush_batch_early():
    rows = [
        {"payload_bytes": n_bytes}
        for n_bytes in [5 << 20, None, 5 << 20, 9 << 20, *[1] * 300]
    ]
    assert list(
        map(len, bounded_batches(rows, pa.schema({"payload_bytes": pa.int64()})))
    ) == [3, 1, 256, 44]


def test_rebuilt_index_matches_original(spark, archive, tmp_path):
    shutil.copytree(f"{archive.folder}/records", tmp_path / "records")
    reindexed = index_archive(spark, str(tmp_path))
    assert sort_rows(reindexed.index.drop("url", "payload_bytes")) == sort_rows(
        archive.index.drop("url", "payload_bytes")
    )


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *headers,
            f"CONTENT-LENGTH: {len(block)}",
        ]
    )
    return gzip.compress(header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_indexes_and_reads_external_crawler_files(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    digest_header = f"WARC-Payload-Digest: SHA1:{hashlib.sha1(b'same').hexdigest()}"
    first_records = [
        make_warc_record("warcinfo", b"software: made up"),
        make_warc_record(
            "request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://a/"
        ),
        make_warc_record(
            "response", http_header + b"same", "WARC-Target-URI:\r\n http://a/"
        ),
        make_warc_record(
            "response",
            http_header + b"caf\xe9",
            "WARC-Target-URI: http://b/",
            "WARC-Payload-Digest: md5:0",
        ),
    ]
    second_records = [
        make_warc_record(
            "revisit", http_header, "WARC-Target-URI: http://c/", digest_header
        ),
        make_warc_record("revisit", b"", "WARC-Target-URI: http://elsewhere/"),
        make_warc_record("response", b"192.0.2.1", "WARC-Target-URI: dns:a"),
    ]
    (tmp_path / "records").mkdir()
    for name, records in {
        "a 1%.warc.gz": first_records,
        "b.warc.gz": second_records,
        "c.warc.gz": [],
        "notes.txt": [b"x"],
    }.items():
        (tmp_path / "records" / name).write_bytes(b"".join(records))
    archive = index_archive(spark, str(tmp_path))
    expected_pages = {
        "http://a/": "same",
        "http://b/": "caf\ufffd",
        "http://c/": "same",
        "dns:a": "192.0.2.1",
    }
    assert archive.index.count() == 5
    assert sort_rows(archive.read_pages()) == sort_rows(
        (None, *page) for page in expected_pages.items()
    )


def test_truncated_file_raises():
    # The second gzip member is truncated on purpose.
    members = iter_gzip_members(
        io.BytesIO(gzip.compress(b"whole") + gzip.compress(b"cut")[:-3])
    )
    assert next(members) == (0, len(gzip.compress(b"whole")), b"whole")
    with pytest.raises(ValueError, match="ends within"):
        next(members)


def test_empty_directory_produces_empty_index(spark, tmp_path):
    (tmp_path / "records").mkdir()
    assert index_archive(spark, str(tmp_path)).index.count() == 0


def test_handles_duplicate_rows_and_null_ids_without_broadcast(spark, tmp_path):
    rows = (
        [(page_id, "u", AT_THE_LIMIT) for page_id in (None, 1, 1, 2, 2)]
        + [(None, None, "y" * 1000)] * 2
        + [(2, "u", "z")]
    )
    with broadcast_limit(spark, 0):
        archive = write_archive(page_table(spark, rows), str(tmp_path))
        assert sort_rows(archive.read_pages()) == sort_rows(rows)
    assert sort_rows(
        archive.index.filter("record_type = 'revisit'").select("page_id")
    ) == [(1,), (1,), (None,)]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(page_table(spark, []), str(tmp_path)).read_pages().count() == 0


def test_query_matches_reference_sql(spark, tmp_path):
    page_table(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.archive_pages(spark, str(tmp_path)),
        run_sql(str(tmp_path), queries_sql.ARCHIVED_PAGES),
    )
