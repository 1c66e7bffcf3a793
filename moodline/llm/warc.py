"""WARC 1.1 archives with index-based reads.

Tasks write ``.warc.gz`` files with one gzip member per record, and emit each record's file, offset, length, URL and
digest. Spark commits those rows as the index, and only indexed records are part of the archive, so failed or retried
tasks cannot drop or duplicate records. Readers filter the index, sort the byte ranges, and coalesce nearby ranges
into a single read. Files written by a crawler are scanned once to build the same index.

Executors access the files through PyArrow, so the folder must be on a file system that both PyArrow and Spark support.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.llm.batches import use_small_batches
from moodline.operators.joins import Lookup
from moodline.session import shuffle_partitions
from moodline.sources import files

RESPONSE, REVISIT = "response", "revisit"

_COMMON_FIELDS = "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_digest STRING"
INDEX_SCHEMA = (
    f"{_COMMON_FIELDS}, payload_bytes BIGINT, file STRING, offset BIGINT, length BIGINT"
)
RECORD_FIELDS = f"{_COMMON_FIELDS}, payload BINARY"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROWS_PER_BATCH = 256
_MAX_READ_BYTES = 8 << 20
_SCAN_BYTES = 1 << 16


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def bounded_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing early once ``payload_bytes`` totals 8 MB to bound task memory."""
    buffer: list[dict] = []
    n_bytes = 0
    for row in rows:
        buffer.append(row)
        n_bytes += row["payload_bytes"] or 0
        if len(buffer) == _ROWS_PER_BATCH or n_bytes >= _MAX_READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters, which would otherwise terminate the header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest} {url}').urn}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record with its payload, or as a revisit record with only the HTTP header."""
    digest = page["payload_digest"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http.encode() + _BLANK_LINE + (page["payload"] or b"")
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == REVISIT:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["response_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["response_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _split_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its headers, keyed by lowercase name, and its content block."""
    head, _, rest = raw.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError(
            "a gzip member holds something other than one whole WARC record"
        )
    return headers, rest[:length]


def _parse_payload_sha1(headers: dict[str, str]) -> str | None:
    """Return the declared payload SHA-1 as hex, or None if there is none. Accepts base32 or hex digests."""
    algorithm, _, value = headers.get("warc-payload-digest", "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def parse_record(raw: bytes) -> dict:
    """Parse one WARC record. Raise if it is truncated, or if a response's payload does not match its digest."""
    headers, block = _split_record(raw)
    payload = None
    digest = _parse_payload_sha1(headers)
    if headers["warc-type"] == RESPONSE:
        payload = (
            block.partition(_BLANK_LINE)[2] if block.startswith(b"HTTP/") else block
        )
        expected_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member. Raise if the last one is truncated."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_SCAN_BYTES)):
                raise ValueError(f"the file ends within the record at offset {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _scan_files(file_names: Iterable[str], folder: str) -> Iterator[dict]:
    """Yield an index entry for each response and revisit record in the given files."""
    file_system, path = FileSystem.from_uri(folder)
    for name in file_names:
        with file_system.open_input_stream(
            f"{path}/{name}", compression=None, buffer_size=_MAX_READ_BYTES
        ) as stream:
            for offset, length, raw in iter_gzip_members(stream):
                record = parse_record(raw)
                if record["record_type"] in (RESPONSE, REVISIT):
                    yield record | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int, level: int
) -> Iterator[dict]:
    """Write a task's pages and yield their index entries. Each file has a hidden name until it is complete."""
    file_system, path = FileSystem.from_uri(folder)
    for first_page in pages:
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with file_system.open_output_stream(
            f"{path}/_{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                member = zlib.compress(format_record(page, date), level, _GZIP_WBITS)
                stream.write(member)
                yield page | {
                    "payload": None,
                    "file": name,
                    "offset": offset,
                    "length": len(member),
                }
                offset += len(member)
                if offset >= file_bytes:
                    break
        file_system.move(f"{path}/_{name}", f"{path}/{name}")


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int
) -> Iterator[list[dict]]:
    """Coalesce one file's entries, sorted by offset, into groups that can each be fetched in one bounded read."""
    group: list[dict] = []
    n_bytes = 0
    for entry in entries:
        gap = (
            max(entry["offset"] - group[-1]["offset"] - group[-1]["length"], 0)
            if group
            else 0
        )
        n_bytes += gap + entry["length"]
        if group and (gap > max_gap_bytes or n_bytes > _MAX_READ_BYTES):
            yield group
            group, n_bytes = [], entry["length"]
        group.append(entry)
    if group:
        yield group


def _read_ranges(
    entries: Iterator[dict], folder: str, max_gap_bytes: int
) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(folder)
    for name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{name}") as file:
            for group in coalesce_ranges(file_entries, max_gap_bytes):
                start = group[0]["offset"]
                buffer = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                for entry in group:
                    member = buffer[entry["offset"] - start :][: entry["length"]]
                    record = parse_record(zlib.decompress(member, _GZIP_WBITS))
                    yield entry | {
                        "record": record,
                        "payload_bytes": record["payload_bytes"],
                    }


@dataclass(frozen=True)
class Archive:
    """An archive folder with WARC files under ``records`` and their Parquet index under ``index``.

    Selected records that are at most ``max_gap_bytes`` apart are fetched in a single read.
    """

    spark: SparkSession
    folder: str
    max_gap_bytes: int = 1 << 16

    @property
    def index(self) -> DataFrame:
        """The index, with one ``INDEX_SCHEMA`` row per record, including the exact URL and full payload size."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def _fetch(self, entries: DataFrame) -> DataFrame:
        """Read each index entry's byte range and return ``page_id``, ``url`` and the parsed ``record``."""
        schema = StructType.fromDDL(
            f"page_id BIGINT, url STRING, record STRUCT<{RECORD_FIELDS}>"
        )
        folder = files.qualify_path(self.spark, f"{self.folder}/records")
        max_gap_bytes = self.max_gap_bytes

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return bounded_batches(
                _read_ranges(_iter_rows(batches), folder, max_gap_bytes),
                to_arrow_schema(schema),
            )

        # Set the partition count explicitly, as entries are far smaller than records. page_id splits skewed ranges.
        ranges = entries.select("page_id", "url", "file", "offset", "length")
        partitioned = ranges.repartitionByRange(
            shuffle_partitions(self.spark), "file", "offset", "page_id"
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            fetch_partition, schema
        )

    def read_records(self, condition: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match ``condition``, as stored. Revisit records have no payload."""
        return self._fetch(self.index.where(condition)).select("record.*")

    def read_pages(self, condition: Column | str = "true") -> DataFrame:
        """Read ``page_id, url, html`` for the index rows matching ``condition``. Invalid UTF-8 becomes U+FFFD.

        Revisits resolve to their response's payload, and are dropped if that response is in another archive.
        """
        selected = self.index.where(condition)
        ranges = resolve_revisits(selected, self.index, "file", "offset", "length")
        return self._fetch(ranges).selectExpr(
            "page_id", "url", "make_valid_utf8(string(record.payload)) AS html"
        )


def resolve_revisits(
    selected: DataFrame, records: DataFrame, *columns: str
) -> DataFrame:
    """Replace ``columns`` of each revisit in ``selected`` with the values from its response in ``records``."""
    is_response = F.col("record_type") == RESPONSE
    # Null struct fields compare equal, so records without page ids join on the digest alone.
    ref_key, page_key = (
        F.struct(F.col(name).alias("id"), "payload_digest")
        for name in ("refers_to", "page_id")
    )
    revisits = selected.where(~is_response).drop(*columns).withColumn("key", ref_key)
    responses = records.where(is_response).select(page_key.alias("key"), *columns)
    referenced = responses.join(
        revisits.select("key").distinct(), "key", "left_semi"
    ).dropDuplicates(["key"])
    return selected.where(is_response).unionByName(
        Lookup(referenced, "key").join(revisits).drop("key")
    )


def index_archive(spark: SparkSession, folder: str) -> Archive:
    """Build the index for crawler-written ``.warc.gz`` files under ``records``. The index must not already exist.

    Each file is streamed record by record in a single task, and must have one gzip member per record. Responses and
    revisits are indexed; other record types are skipped. Ids are null unless present in the record headers, and
    ``payload_bytes`` is null for revisits. A corrupt record fails the job. If no files match, the archive is empty.
    """
    source = files.qualify_path(spark, f"{folder}/records")
    schema = StructType.fromDDL(INDEX_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _scan_files(map(itemgetter("file"), _iter_rows(batches)), source)
        return bounded_batches(entries, to_arrow_schema(schema))

    # Spark lists the files and assigns them to tasks by size. Only the path is selected, so it does not open them.
    listing = spark.read.load(
        f"{folder}/records", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    file_names = listing.selectExpr("substring_index(path, '/', -1) AS file")
    file_names.mapInArrow(scan_partition, schema).write.parquet(f"{folder}/index")
    return Archive(spark, folder)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> Archive:
    """Write one WARC record per ``page_id, url, html`` row. The folder must not already contain an index.

    The payload is the UTF-8 encoded HTML (empty if null) and is never truncated. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response and the rest become
    revisits. Smaller payloads are always responses. The writer rolls over to a new file once the current one reaches
    ``file_bytes``. Records are timestamped with ``captured_at``, which defaults to the current time.

    A null or empty URL is written as ``about:blank``. Duplicate rows each get a record, and rows that tie for the
    largest id are all responses. Null ids sort lowest and are never referenced by a revisit. Empty input produces
    an empty archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {
            "payload_digest": F.sha1("payload"),
            "payload_bytes": F.length("payload").cast("long"),
        }
    )

    by_digest = payloads.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    responses = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("response"),
        F.count("*").alias("n_copies"),
    )
    joined = Lookup(
        responses.where("n_copies > 1").drop("n_copies"), "payload_digest"
    ).join(payloads, "left")
    records = joined.withColumn(
        "refers_to", F.expr("nullif(response.page_id, page_id)")
    ).withColumns(
        {
            "record_type": F.when(F.col("refers_to").isNull(), RESPONSE).otherwise(
                REVISIT
            ),
            "payload": F.when(F.col("refers_to").isNull(), F.col("payload")),
            "response_url": F.col("response.url"),
        }
    )

    files.make_folder(spark, f"{folder}/records")
    target = files.qualify_path(spark, f"{folder}/records")
    schema = StructType.fromDDL(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_files(
            _iter_rows(batches), target, date, file_bytes, compression_level
        )
        return bounded_batches(entries, to_arrow_schema(schema))

    records.drop("response").mapInArrow(write_partition, schema).write.parquet(
        f"{folder}/index"
    )
    return Archive(spark, folder)
