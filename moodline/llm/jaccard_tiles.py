"""Per-task kernels of the Jaccard join: computing shingle sets and comparing the sets of one tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.llm.hashing import TextBytes, Tokens, counts_to_offsets, find_runs

_BITS_PER_SHINGLE = 4


def compute_shingle_sets(batch: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-blank text shorter than ``n_words`` is one shingle."""
    texts = TextBytes(pc.ascii_lower(batch))
    words = texts.tokens(*find_runs(texts.in_words()))
    shingle_sets = []
    for word_hashes, shingles in zip(
        words.per_text(), words.ngrams(n_words).per_text()
    ):
        if 0 < len(word_hashes) < n_words:
            shingles = (
                Tokens(word_hashes, np.array([len(word_hashes)]))
                .ngrams(len(word_hashes))
                .hashes
            )
        shingles.sort()
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return shingle_sets


class Tile:
    """Shingle sets to compare pairwise, either within one block or across two blocks.

    Each set has a bitmap in which its shingles set one bit each. A bit that differs between two bitmaps implies a
    shingle in only one of the sets, so counting such bits gives an upper bound on their overlap (Sandes et al., 2020).
    """

    def __init__(self, members: pa.Table, min_percent: int):
        self.members = members.sort_by([("size", "ascending"), ("node", "ascending")])
        self.min_percent = min_percent
        self.nodes, self.sizes, self.blocks, self.is_home = (
            self.members[name].to_numpy()
            for name in ("node", "size", "block", "is_home")
        )
        self.is_across = members["low_block"][0] != members["high_block"][0]
        shingles = pc.list_flatten(self.members["shingles"]).to_numpy()
        self.sets = np.split(shingles, counts_to_offsets(self.sizes)[1:-1])
        n_bits = max(64, 1 << int(_BITS_PER_SHINGLE * self.sizes[-1]).bit_length())
        bits = np.zeros((len(self.nodes), n_bits), bool)
        bits[
            np.repeat(np.arange(len(self.nodes)), self.sizes), shingles & (n_bits - 1)
        ] = True
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    def _is_enough(
        self, overlap: np.ndarray | int, i: int, j: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.min_percent * (
            self.sizes[i] + self.sizes[j] - overlap
        )

    def _in_reach(self, i: int) -> np.ndarray:
        """Return the indices of the later sets that pass the size filter and that this tile must compare with ``i``."""
        candidates = np.arange(
            i + 1,
            np.searchsorted(
                self.sizes, 100 * self.sizes[i] // self.min_percent, "right"
            ),
        )
        if self.is_across:
            candidates = candidates[self.blocks[candidates] != self.blocks[i]]
        return candidates if self.is_home[i] else candidates[self.is_home[candidates]]

    def _pass_bitmaps(self, i: int, candidates: np.ndarray) -> np.ndarray:
        hamming_dist = np.bitwise_count(self.bitmaps[candidates] ^ self.bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            self._is_enough(
                (self.sizes[i] + self.sizes[candidates] - hamming_dist) // 2,
                i,
                candidates,
            )
        ]

    def _overlap(self, i: int, j: int) -> int:
        smaller, larger = self.sets[i], self.sets[j]
        return np.count_nonzero(
            larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        )

    def _own_links(self) -> Iterator[tuple[int, int, int]]:
        """Yield similar pairs and their overlap, only under each pair's first shared anchor to avoid duplicates."""
        earlier_anchors = list(map(set, self.members["earlier_anchors"].to_pylist()))
        for i in range(len(self.nodes) - 1):
            for j in self._pass_bitmaps(i, self._in_reach(i)):
                is_first_shared_anchor = earlier_anchors[i].isdisjoint(
                    earlier_anchors[j]
                )
                if is_first_shared_anchor and self._is_enough(
                    overlap := self._overlap(i, j), i, j
                ):
                    yield i, j, overlap

    def links(self) -> pa.Table:
        """Return the similar node pairs assigned to this tile, with their intersection sizes."""
        pairs = [
            (self.nodes[i], self.nodes[j], overlap)
            for i, j, overlap in self._own_links()
        ]
        return pa.table(
            list(np.array(pairs, np.int64).reshape(-1, 3).T),
            ["one", "other", "intersection"],
        )

    def link_counts(self) -> pa.Table:
        """Count the documents linked to each node by the pairs assigned to this tile."""
        n_copies = self.members["n_copies"].to_numpy()
        n_links = np.zeros(len(self.nodes), np.int64)
        for i, j, _ in self._own_links():
            n_links[i] += n_copies[j]
            n_links[j] += n_copies[i]
        return pa.table({"node": self.nodes, "n_links": n_links}).filter(n_links > 0)

    def stars(self) -> pa.Table:
        """Map each linked node to the root of its component in this tile: the first pivot, or else the first node.

        Pairs that are already connected are not compared, so a tile of near-duplicates takes linear time.
        """
        labels = np.arange(len(self.nodes))
        for i in range(len(self.nodes) - 1):
            candidates = self._in_reach(i)
            for j in self._pass_bitmaps(i, candidates[labels[candidates] != labels[i]]):
                if labels[j] != labels[i] and self._is_enough(
                    self._overlap(i, j), i, j
                ):
                    labels[labels == labels[j]] = labels[i]
        root_order = np.lexsort(
            (self.nodes, ~self.members["is_pivot"].to_numpy(), labels)
        )
        roots = self.nodes[root_order[np.searchsorted(labels[root_order], labels)]]
        edges = self.members.select(["anchor", "band", "node"]).append_column(
            "root", pa.array(roots)
        )
        return edges.filter(roots != self.nodes)
