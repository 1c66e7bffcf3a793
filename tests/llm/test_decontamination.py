"""Tests for greedy string tiling against a brute-force reference, and for leak detection in synthetic documents."""

import random
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm import queries
from moodline.llm.decontamination import Decontaminator
from moodline.llm.string_tiling import greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    sample_documents,
    table,
    with_conflicting_columns,
)
from tests.support import broadcast_limit, sample_data


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(p: int, t: int) -> int:
        return next(
            n
            for n in range(len(pattern))
            if pattern[p + n] is None or pattern[p + n] != text[t + n]
        )

    while True:
        neg_length, p, t = min(
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length] = text[t : t + length] = [None] * length


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 1), max_size=45),
    st.lists(st.sampled_from([0, 0, 1, 1, None]), max_size=45),
    st.data(),
)
def test_running_karp_rabin_matches_reference_tiling(pattern, noise, data):
    text = (
        pattern[data.draw(st.integers(0, 45)) :]
        + noise
        + pattern[: data.draw(st.integers(0, 30))]
    )
    min_match = data.draw(st.integers(1, 5))
    assert greedy_tiles(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_detects_injected_leaks_and_retains_clean_documents(spark):
    words = random_text(40, 1).split()
    shuffled = " filler ".join(
        " ".join(words[i : i + 5]) for i in (35, 5, 20, 0, 30, 10, 25, 15)
    )
    rows = [
        (1, f"{random_text(200_000, 2)} {' '.join(words)}"),
        (2, shuffled),
        (3, "“" + "”,\n“".join(words).upper()),
        (None, " ".join(words[:20])),
        *[(4, "so: Five WÖRDS make this item.")] * 2,
        (4, " ".join(words[:19] * 3)),
        (5, " ".join(reversed(words))),
        (6, "five wörds make this, too short"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    items = [(7, " ".join(words))] * 2 + [
        (None, "Five wörds make this item"),
        (8, "too short"),
        (9, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "key doc seeds")
    items_df = table(spark, items, "item_id")
    leaks_df = Decontaminator().find_leaks(
        docs_df, with_conflicting_columns(items_df, "item pattern")
    )
    expected = [
        (1, 7, 1.0, 1),
        (2, 7, 1.0, 8),
        (3, 7, 1.0, 1),
        (4, None, 1.0, 1),
        (None, 7, 0.5, 1),
    ]
    assert (
        sort_rows(leaks_df.selectExpr("doc_id", "item_id", "coverage", "size(tiles)"))
        == expected
    )
    assert leaks_df.filter("doc_id = 1").first().tiles == [(0, 200_000, 40)]
    with broadcast_limit(spark, 0):
        clean_df = Decontaminator().remove_leaks(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sort_rows(
        clean_df.select("doc_id", "text")
    ) == sort_rows(rows[6:])


def test_seed_join_matches_brute_force_tiling_of_all_pairs(spark):
    rng = random.Random(3)
    template = random_text(9, 0, 5)
    items = [
        (i, f"{template} {random_text(rng.randint(0, 16), i + 1, 5)}")
        for i in range(12)
    ]
    docs = [
        (i, f"{template * (i % 2)} {random_text(90, i + 100, 5)}") for i in range(40)
    ]
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            tiles = reference_greedy_tiling(item.split(), text.split(), 3)
            if 100 * sum(length for *_, length in tiles) >= 70 * len(item.split()):
                expected.append((doc_id, item_id, sorted(tiles)))
    leaks_df = Decontaminator(3, 70).find_leaks(
        table(spark, docs), table(spark, items, "item_id")
    )
    assert 20 < len(expected) < 460
    assert sorted(leaks_df.select("doc_id", "item_id", "tiles").collect()) == expected


def test_finds_no_leaks_when_either_input_is_empty(spark):
    rows = [(1, random_text(30, 1))]
    assert (
        Decontaminator()
        .find_leaks(table(spark, []), table(spark, rows, "item_id"))
        .count()
        == 0
    )
    assert (
        Decontaminator()
        .remove_leaks(table(spark, rows), table(spark, [], "item_id"))
        .collect()
        == rows
    )


def test_query_matches_substring_search_on_sample_documents(spark):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    path = sample_data("sf0.01")
    items = [
        (row["item_id"], normalise(row["text"]))
        for row in pq.read_table(f"{path}/benchmark.parquet").to_pylist()
    ]
    docs = [(doc_id, normalise(text)) for doc_id, text in sample_documents("sf0.01")]
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        sort_rows(queries.find_benchmark_leaks(spark, path).select("doc_id", "item_id"))
        == sort_rows(expected)
        != []
    )
