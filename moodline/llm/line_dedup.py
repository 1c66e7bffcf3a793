"""Deduplicate runs of lines across a corpus using winnowing.

A *window* is the shortest run long enough to count as a duplicate, taken forwards or backwards from each line.
The smallest line hash in each window is selected as a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Equal runs
contain equal windows, so they are guaranteed to share fingerprints. Positions are joined on fingerprint, and
each match is extended both ways to the ends of the windows that selected it. Matches are grouped by the hash of the
extension rather than compared pairwise, so a line found in a third of the corpus costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.batches import document_key, unique_column_name, with_kernel_columns
from moodline.llm.hashing import (
    TextBytes,
    Tokens,
    to_list_array,
    mix64,
    counts_to_offsets,
    positions_within_groups,
    find_runs,
)
from moodline.operators.joins import Lookup, salted_join
from moodline.sources.scratch import stage, stage_job_result

DEFAULT_MIN_LINES = 3
DEFAULT_MIN_WORDS = 50

_EXTENSION_SCHEMA = "run_hash BIGINT, first_line INT, last_line INT, line_before INT"
_SELECTED_SCHEMA = f"selected ARRAY<STRUCT<fingerprint BIGINT, extensions ARRAY<STRUCT<{_EXTENSION_SCHEMA}>>>>"


def _hash_nonblank_lines(texts: TextBytes) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the hashes, word counts and line numbers of non-blank lines. Lines are trimmed before hashing."""
    word_starts, word_ends = find_runs(texts.in_words())
    line_starts, line_ends = texts.lines()
    first_word = np.searchsorted(word_starts, line_starts)
    next_word = np.searchsorted(word_starts, line_ends)
    nonblank = np.flatnonzero(first_word < next_word)
    lines = texts.tokens(
        word_starts[first_word[nonblank]], word_ends[next_word[nonblank] - 1]
    )
    line_numbers = (
        nonblank - np.searchsorted(line_starts, texts.offsets[:-1])[lines.rows()]
    )
    return lines, (next_word - first_word)[nonblank], line_numbers.astype(np.int32)


def _find_windows(
    lines: Tokens, n_words: np.ndarray, min_lines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the distinct windows, which cover every run that meets either minimum."""
    word_offsets = counts_to_offsets(n_words)
    text_offsets = counts_to_offsets(lines.counts)
    rows = lines.rows()
    idx = np.arange(len(n_words))
    ends = np.minimum(
        idx + min_lines, np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
    )
    starts = np.maximum(
        idx + 1 - min_lines,
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1,
    )
    fwd_mask = ends <= text_offsets[rows + 1]
    bwd_mask = (starts >= text_offsets[rows]) & (ends[starts] != idx + 1)
    return np.append(idx[fwd_mask], starts[bwd_mask]), np.append(
        (ends - idx)[fwd_mask], (idx + 1 - starts)[bwd_mask]
    )


def _winnow(batch: pa.Array, min_lines: int, min_words: int) -> dict[str, pa.Array]:
    lines, n_words, line_numbers = _hash_nonblank_lines(TextBytes(batch))
    starts, lengths = _find_windows(lines, n_words, min_lines, min_words)
    min_idx = starts.copy()
    run_hashes = lines.hashes[starts]
    for offset in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        line_idx = starts[active] + offset
        run_hashes[active] = mix64(run_hashes[active]) ^ lines.hashes[line_idx]
        min_idx[active] = np.where(
            lines.hashes[line_idx] <= lines.hashes[min_idx[active]],
            line_idx,
            min_idx[active],
        )

    windows = {
        "run_hash": run_hashes,
        "first_line": line_numbers[starts],
        "last_line": line_numbers[starts + lengths - 1],
        "line_before": np.where(
            positions_within_groups(lines.counts)[starts] > 0,
            line_numbers[starts - 1],
            -1,
        ),
    }
    extensions = pa.record_batch(windows).to_struct_array().take(np.argsort(min_idx))
    positions, n_windows = np.unique(min_idx, return_counts=True)
    field_arrays = [lines.hashes[positions], to_list_array(extensions, n_windows)]
    selected = pa.StructArray.from_arrays(field_arrays, ["fingerprint", "extensions"])
    return {
        "selected": to_list_array(
            selected, np.bincount(lines.rows()[positions], minlength=len(batch))
        )
    }


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int, min_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc, first_line, last_line, source_id`` for each run to delete, where ``doc`` is a document key."""
    if min(min_lines, min_words) < 1:
        raise ValueError("a repeat needs at least one line and one word")
    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    winnowed = with_kernel_columns(
        keyed,
        "text",
        lambda: lambda batch: _winnow(batch, min_lines, min_words),
        _SELECTED_SCHEMA,
    )
    fingerprints = stage(winnowed.select("doc", F.inline("selected")), "fingerprints")

    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = stage(
        salted_join(fingerprints, shared, ["fingerprint"]).select(
            "doc", F.inline("extensions")
        ),
        "matches",
    )
    position = F.struct("doc", "first_line")
    earliest = (
        matches.groupBy("run_hash")
        .agg(F.min(position).alias("source"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = salted_join(matches, earliest, ["run_hash"]).filter(
        position != F.col("source")
    )

    doc_window = Window.partitionBy("doc").orderBy("first_line", "last_line")
    prev_max_line = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = duplicates.withColumn("opens_run", F.col("line_before") > prev_max_line)
    numbered = flagged.withColumn("run_no", F.count_if("opens_run").over(doc_window))
    return numbered.groupBy("doc", "run_no").agg(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.min("source.doc.id").alias("source_id"),
    )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = DEFAULT_MIN_LINES,
    min_words: int = DEFAULT_MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the runs that ``delete_repeated_runs`` deletes: id, ``first_line``, ``last_line`` and ``source_id``.

    Line numbers are zero-based, and adjacent or overlapping runs are merged. The source is the earliest document
    containing part of the run.
    """
    runs = _find_duplicate_runs(docs, min_lines, min_words, id_col, text_col)
    return runs.select(
        F.col("doc.id").alias(id_col), "first_line", "last_line", "source_id"
    )


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = DEFAULT_MIN_LINES,
    min_words: int = DEFAULT_MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Delete every run of at least ``min_lines`` lines or ``min_words`` words that also starts at an earlier position.

    Earlier means in a document with a smaller id, or on a preceding line of the same one. Lines are split on line feeds
    and trimmed for comparison. Blank lines are ignored when matching and removed only from between deleted lines.

    Every row is returned with its other columns, and ``n_deleted_lines`` is added or replaced. A text with all lines
    deleted becomes empty, and a null text stays null. Null ids sort first, and a hash breaks ties between different
    texts with the same id. Rows with the same id and text count as one document, so they all get the same result.
    """
    key_col, runs_col, lines_col = (
        unique_column_name(docs, name) for name in ("key", "runs", "lines")
    )
    duplicates = stage_job_result(
        docs.sparkSession,
        "runs",
        lambda: _find_duplicate_runs(docs, min_lines, min_words, id_col, text_col),
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first_line", "last_line")))
    runs_by_doc = Lookup(
        duplicates.groupBy(F.col("doc").alias(key_col)).agg(
            sorted_runs.alias(runs_col)
        ),
        key_col,
    )
    with_runs = runs_by_doc.join(
        docs.withColumn(key_col, document_key(id_col, text_col)), "left"
    )

    remaining_lines = f"""flatten(zip_with(
        array_prepend({runs_col}.last_line, -1), array_append({runs_col}.first_line, size({lines_col})),
        (deleted, next) -> slice({lines_col}, deleted + 2, next - deleted - 1)))"""
    n_deleted = (
        f"aggregate({runs_col}, 0L, (n, run) -> n + run.last_line - run.first_line + 1)"
    )
    with_lines = with_runs.withColumn(
        lines_col, F.when(F.col(runs_col).isNotNull(), F.split(text_col, "\n"))
    )
    return with_lines.withColumns(
        {
            text_col: F.coalesce(F.array_join(F.expr(remaining_lines), "\n"), text_col),
            "n_deleted_lines": F.coalesce(F.expr(n_deleted), F.lit(0)),
        }
    ).drop(key_col, runs_col, lines_col)
