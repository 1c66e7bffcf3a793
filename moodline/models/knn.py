"""k-nearest neighbours (k-NN) classification by majority vote over labelled tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.vectors import count_positive, majority_vote
from moodline.models.scoring import Scorer
from moodline.operators.neighbours import DEFAULT_K, NeighbourIndex

# The neighbour fields required for the majority vote.
VOTE_FIELDS = ("label",)


def index_tweets(
    labelled: DataFrame, scorer: Scorer, k: int = DEFAULT_K, recall: float | None = None
) -> NeighbourIndex:
    """Embed and index a corpus of ``item_id``, ``label`` and ``text``. Neighbours have ``id`` and ``label``."""
    corpus = scorer.embed(labelled).selectExpr("item_id AS id", "label", "features")
    return NeighbourIndex(corpus, scorer.embedding.size, k, recall)


def with_vote(df: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Replace ``neighbours`` with ``n_neighbours``, ``n_positive`` and the majority vote (null if no neighbours)."""
    nearest = F.col("neighbours")
    cols = {
        "n_neighbours": F.size(nearest),
        "n_positive": count_positive(nearest),
        output_col: majority_vote(nearest),
    }
    return df.withColumns(cols).drop("neighbours")


def with_all_predictions(
    df: DataFrame, scorer: Scorer, index: NeighbourIndex
) -> DataFrame:
    """Add ``pred_logreg``, ``pred_forest`` and ``pred_knn`` from the ``text`` column, cleaning each text only once."""
    scored = scorer.score_features(scorer.embed(df)).drop("tokens")
    return with_vote(index.search(scored, fields=VOTE_FIELDS), "pred_knn")
