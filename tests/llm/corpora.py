"""Synthetic test documents and pure Python reference implementations of several operators."""

from __future__ import annotations

import base64
import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from moodline.llm.byte_bpe import SPLIT_PATTERN
from tests.support import sample_data

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Covers null and blank text, whitespace variants, control and multi-byte characters, and special token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "One two\r\nOne two\r\n\r\n\r\nONE TWO",
    "\x00nul \x1c\x1d fs\x1f 'll \xa0nbsp\xa0 \x85 next\N{LINE SEPARATOR} \N{IDEOGRAPHIC SPACE}wide  ",
    "É é İ ß ǅ 😀😀 漢字かな ١٢٣ ½ e\N{COMBINING ACUTE ACCENT} \N{LOWER ONE EIGHTH BLOCK} Ā <unk>",
    "it's we'll I'LL 'sam''d <|endoftext|> a<|endoftext|><|endoftext|>b <|endoftext",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark #*$%&|<> " + "a" * 3000 + " " * 500 + "9" * 700,
]


def random_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate ``n_words`` random words from a vocabulary of size ``vocab_size``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a DataFrame with three partitions from ``(id, text)`` tuples."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_col: ids, text_col: texts})).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, col_names: str) -> DataFrame:
    """Add a string column for each space-separated name, plus one with a dotted name, to test name collisions."""
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in [*col_names.split(), "a.b"])
    )


def sample_documents(scale: str = "sf0.001") -> list[tuple[int, str]]:
    """Read ``(doc_id, text)`` tuples from the sample documents table."""
    columns = pq.read_table(f"{sample_data(scale)}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


def sort_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, n: int = 5) -> set[tuple]:
    """Return the set of word shingles used by the Jaccard join."""
    words = words_of((text or "").translate(_LOWER))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def vocabulary_file(file_name: str) -> str:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{file_name}"


def tiktoken_encoding(file_name: str) -> tiktoken.Encoding:
    """Build the reference tiktoken encoding from a BPE rank file."""
    lines = (
        line.split()
        for line in Path(vocabulary_file(file_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
