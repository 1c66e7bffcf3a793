"""Shared helpers for the tokenisation operators: vocabulary file loading and caching of encoded words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

_MAX_CACHE_CHARS = 4 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return file.read_bytes()


class PieceCache:
    """A per-task cache of results keyed by text piece. It is cleared when it reaches about 50 MB."""

    def __init__(self, compute_fn: Callable[[list[str]], Iterable]):
        self._compute = compute_fn
        self._known: dict[str, object] = {}
        self._n_chars = 0

    def look_up(self, texts: list[list[str]]) -> Iterator[Iterator]:
        """Return the results for each text's pieces. All cache misses are computed in one call."""
        if self._n_chars > _MAX_CACHE_CHARS:
            self._known, self._n_chars = {}, 0
        if misses := list(set(chain.from_iterable(texts)).difference(self._known)):
            self._known.update(zip(misses, self._compute(misses), strict=True))
            self._n_chars += sum(map(len, misses))
        return (map(self._known.__getitem__, pieces) for pieces in texts)
