"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import byte_bpe, warc
from moodline.llm.decontamination import Decontaminator
from moodline.llm.jaccard import JaccardJoin
from moodline.llm.licences import scan_licences
from moodline.llm.line_dedup import delete_repeated_runs
from moodline.llm.quality import LikelihoodRatio, fit_likelihood_ratio, score_quality
from moodline.llm.sharding import assign_shards
from moodline.llm.tables import read_table
from moodline.llm.token_counts import count_tokens
from moodline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from moodline.operators.joins import Lookup
from moodline.sources.scratch import scratch_path, stage
from moodline.sources.tables import create_small_table, repartition_small_scan

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)
N_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small inputs so that even a single file is spread across the cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> LikelihoodRatio:
    """Fit the likelihood ratio of documents labelled high-quality and non-toxic against all documents."""
    texts = docs.select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
        .distinct()
    )
    return fit_likelihood_ratio(Lookup(trusted_ids, "doc_id").join(texts), texts)


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. Unmatched pages are allowed."""
    rules = create_small_table(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, read every record back, and return the size and SHA-1 of each page's full payload."""
    archive = warc.write_archive(
        read_table(spark, data_dir, "pages"), output_dir or scratch_path(spark, "warc")
    )
    payload_metadata = {
        "n_bytes": F.length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    records = stage(
        archive.read_records().withColumns(payload_metadata).drop("payload", "url"),
        "records",
    )
    return warc.resolve_revisits(records, records, *payload_metadata).selectExpr(
        "page_id",
        "n_bytes AS payload_bytes",
        "sha1 AS payload_digest",
        "record_type",
        "refers_to",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains at least half of a benchmark item, with the item and the matching tiles."""
    return Decontaminator().find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign all documents to 24 shards balanced by byte size. ``slot`` is a document's position in its shard."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(
        docs, N_SHARDS, slot_map_dir or scratch_path(spark, "slot-map")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a score for every document, and flag those that pass the filter."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, fit_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def detect_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    return scan_licences(read_documents(spark, data_dir))


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str = TOKENIZER_FILE
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1,024-token context window."""
    token_counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return (
        JaccardJoin()
        .components(read_documents(spark, data_dir))
        .select("doc_id", "n_shingles", "component_id")
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of three lines or fifty words that occur earlier in the corpus."""
    return delete_repeated_runs(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_deleted_lines"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, rank_path: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document, and return the digests of its token ids and of the decoded bytes."""
    round_tripped = byte_bpe.round_trip(
        read_documents(spark, data_dir), byte_bpe.ByteBpe.from_rank_file(rank_path)
    )
    return round_tripped.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
