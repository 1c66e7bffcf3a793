"""Test the pipeline on sample documents with injected synthetic cases, and each stage on edge-case rows."""

import random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast, SparkContext

import corpus_pipeline
from moodline.llm.queries import RANK_FILE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    sample_documents,
    table,
    tiktoken_encoding,
    with_conflicting_columns,
)
from tests.support import sample_data

SAMPLE_SCALE = "sf0.001"


def sample_table(name: str) -> pa.Table:
    return pq.read_table(f"{sample_data(SAMPLE_SCALE)}/{name}.parquet")


def make_clean_text(n_words: int, seed: int) -> str:
    """Generate a text by sampling words from the high-quality, non-toxic sample documents."""
    clean_ids = {
        row["doc_id"]
        for row in sample_table("labels").to_pylist()
        if row["quality"] and not row["toxic"]
    }
    words = [
        word
        for doc_id, text in sample_documents(SAMPLE_SCALE)
        if doc_id in clean_ids
        for word in text.split()
    ]
    return " ".join(random.Random(seed).choices(words, k=n_words))


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    prefix, shared_passage, suffix, original = (
        make_clean_text(200, seed) for seed in range(4)
    )
    benchmark_text = max(
        sample_table("benchmark")["text"].to_pylist(), key=len
    ).replace("\n", " ")
    cases = {
        1000: (f"{prefix}\n{shared_passage}", f"{prefix}\n{shared_passage}"),
        1001: (f"{shared_passage}\n{suffix}", suffix),
        1002: (f"{prefix}\n{shared_passage}", None),
        1003: (original, original),
        1004: (f"{original} and the", None),
        1005: (f"{make_clean_text(200, 5)} {benchmark_text}", None),
        1006: (make_clean_text(200, 6).replace(" ", "### "), None),
        1007: (make_clean_text(19, 7), None),
        1008: (None, None),
    }
    documents = sample_table("documents")
    injected = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, (text, _) in cases.items()],
        documents.schema,
    )
    pq.write_table(
        pa.concat_tables([documents, injected]), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        pq.write_table(sample_table(name), tmp_path / f"{name}.parquet")

    encoding = tiktoken_encoding(RANK_FILE)
    texts = {
        row.doc_id: encoding.decode(row.token_ids)
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert {doc_id: texts.get(doc_id) for doc_id in cases} == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }
    assert 130 < len(texts) < 190


def test_pipeline_destroys_all_broadcast_variables(spark):
    with (
        patch.object(
            SparkContext, "broadcast", autospec=True, side_effect=SparkContext.broadcast
        ) as broadcast_spy,
        patch.object(
            Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
        ) as destroy_spy,
    ):
        encoded = corpus_pipeline.run(spark, sample_data(SAMPLE_SCALE))
    assert destroy_spy.call_count == broadcast_spy.call_count > 0
    assert encoded.filter("size(token_ids) > 0").count() > 130


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, name, apply
):
    clean_rows = [
        (None, make_clean_text(60, 1)),
        (50, make_clean_text(60, 2)),
        (50, make_clean_text(60, 2)),
        (51, make_clean_text(60_000, 3)),
    ]
    edge_rows = list(enumerate(EDGE_CASE_TEXTS, 500))
    docs = table(spark, edge_rows + clean_rows).selectExpr(
        "*", "string(NULL) AS lang", "'' AS source", "bigint(NULL) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "original row kept score key n_deleted_lines n_tokens"
    )
    result = apply(spark, docs, sample_data(SAMPLE_SCALE))
    if name == "byte_bpe":
        assert sort_rows(result.selectExpr("doc_id", "n_tokens > 0")) == sort_rows(
            (doc_id, bool(text)) for doc_id, text in edge_rows + clean_rows
        )
    else:
        expected = {
            "quality_rules": clean_rows,
            "jaccard_join": edge_rows + list(set(clean_rows)),
        }.get(name, edge_rows + clean_rows)
        assert result.dtypes == docs.dtypes and sort_rows(
            result.select("doc_id", "text")
        ) == sort_rows(expected)
    assert apply(spark, docs.limit(0), sample_data(SAMPLE_SCALE)).count() == 0


def test_line_dedup_updates_n_chars_of_shortened_documents(spark):
    docs = table(
        spark, [(1, "a\nb\nc"), (2, "é\na\nb\nc"), (3, "a\nb\nc\n ")]
    ).selectExpr("*", "99L AS n_chars")
    result = corpus_pipeline.delete_repeated_lines(
        spark, docs, sample_data(SAMPLE_SCALE)
    )
    assert sorted(result.collect()) == [(1, "a\nb\nc", 99), (2, "é", 1)]
