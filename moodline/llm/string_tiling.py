"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

Match = tuple[int, int, int]

_FIRST_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


def _window_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window that contains no marked (None) token."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    rolling_hash = n_unmarked = 0
    for i, token in enumerate(tokens):
        if token is None:
            rolling_hash = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[i - length] * outgoing_weight if n_unmarked > length else 0
        )
        rolling_hash = (rolling_hash * _BASE + token - outgoing_term) % _MODULUS
        if n_unmarked >= length:
            yield i - length + 1, rolling_hash


def _maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Match]:
    """Yield maximal unmarked matches of at least ``search_length`` tokens. Both lists must end in a None sentinel."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _window_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(start)
    for text_pos, window_hash in _window_hashes(text, search_length):
        for pattern_pos in starts_by_hash.get(window_hash, ()):
            if (
                pattern[pattern_pos - 1] is not None
                and pattern[pattern_pos - 1] == text[text_pos - 1]
            ):
                continue
            length = 0
            while (
                pattern[pattern_pos + length] is not None
                and pattern[pattern_pos + length] == text[text_pos + length]
            ):
                length += 1
            if length >= search_length:
                yield pattern_pos, text_pos, length


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Match]:
    """Return tiles as (pattern start, text start, length), selected longest first with no overlap in either sequence.

    Ties are broken by the earliest position in the pattern, then in the text. None marks a token that matches
    nothing.
    """
    pattern, text = [*pattern, None], [*text, None]
    tiles = []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            (-length, *starts)
            for *starts, length in _maximal_matches(pattern, text, search_length)
        )
        while queue:
            negative_length, pattern_pos, text_pos = heapq.heappop(queue)
            length = -negative_length
            unmarked = [
                pattern[pattern_pos + i] is not None and text[text_pos + i] is not None
                for i in range(length)
            ]
            if all(unmarked):
                tiles.append((pattern_pos, text_pos, length))
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                continue
            for is_unmarked, offsets in groupby(range(length), unmarked.__getitem__):
                run = list(offsets)
                if is_unmarked and len(run) >= search_length:
                    heapq.heappush(
                        queue, (-len(run), pattern_pos + run[0], text_pos + run[0])
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
