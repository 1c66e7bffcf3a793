"""Nearest-neighbour search by cosine similarity, exact or approximate."""

from moodline.operators.neighbours.blocks import Ranking
from moodline.operators.neighbours.index import (
    DEFAULT_K,
    DEFAULT_RECALL,
    NeighbourIndex,
)

__all__ = ["DEFAULT_K", "DEFAULT_RECALL", "NeighbourIndex", "Ranking"]
