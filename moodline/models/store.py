"""Versioned storage for trained models that allows interrupted training to resume.

``FOLDER/embedding``, ``FOLDER/logreg`` and ``FOLDER/forest`` each contain numbered versions. A version consists of
the model table and a ``card.json`` with training metadata. Versions are never overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodline.models.embedding import Embedding
from moodline.models.forest import Forest, to_forest
from moodline.models.logistic import LogisticModel, to_logistic
from moodline.sources import files
from moodline.sources.tables import read_table, table_path
from moodline.sources.versions import list_versions, publish_version

CLASSIFIERS = ("logreg", "forest")

TABLES = {
    "embedding": "word_vectors",
    "logreg": "logreg_weights",
    "forest": "forest_trees",
}
MODEL_LOADERS = {"embedding": Embedding, "logreg": to_logistic, "forest": to_forest}

# Values of ``ModelCard.split`` for when the training data is not a named split.
ALL_ROWS, UNKNOWN_ROWS = "all rows", "unknown"

_MODEL_CARD_FILE = "card.json"


def load_model(
    spark: SparkSession, folder: str, kind: str
) -> Embedding | LogisticModel | Forest:
    """Load a model of the given kind from its table in ``folder``."""
    return MODEL_LOADERS[kind](read_table(spark, folder, TABLES[kind]))


@dataclass(frozen=True)
class FittedModel:
    """An unsaved model: its table, training row count, parameters and any tuning results."""

    table: DataFrame
    n_rows: int
    parameters: dict
    trials: list[dict] = field(default_factory=list)


@dataclass(frozen=True)
class ModelCard:
    """Model metadata. ``uid`` identifies the fit and ``embedding_uid`` its embedding; for an embedding they are equal.

    ``split`` is the corpus split used for training. ``tuned`` is true if a hyperparameter search chose ``parameters``.
    """

    uid: str
    embedding_uid: str
    table_bytes: int
    n_rows: int
    parameters: dict
    trials: list[dict]
    split: str = UNKNOWN_ROWS
    tuned: bool = False


@dataclass(frozen=True)
class StoredModel:
    """A fully written model version. ``is_new`` is true if it was saved by the call that returned it."""

    spark: SparkSession
    kind: str
    folder: str
    card: ModelCard
    is_new: bool = False

    @cached_property
    def model(self) -> Embedding | LogisticModel | Forest:
        """The model, loaded from storage."""
        return load_model(self.spark, self.folder, self.kind)

    def table(self) -> DataFrame:
        """Read the model table with all stored columns."""
        return self.spark.read.parquet(table_path(self.folder, TABLES[self.kind]))


class ModelStore:
    """Saves and retrieves ``embedding``, ``logreg`` and ``forest`` models."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _versions(self, kind: str) -> Iterator[StoredModel]:
        """Iterate over the complete versions, latest first."""
        folders = reversed(list_versions(self.spark, f"{self.folder}/{kind}"))
        return filter(None, (self._open(kind, folder) for folder in folders))

    def find(
        self, kind: str, embedding_uid: str | None = None, **card_filters: object
    ) -> StoredModel | None:
        """Return the latest complete version matching ``card_filters`` and ``embedding_uid`` (if given), or None."""
        for stored in self._versions(kind):
            matches_filters = all(
                getattr(stored.card, name) == value
                for name, value in card_filters.items()
            )
            if matches_filters and embedding_uid in (None, stored.card.embedding_uid):
                return stored
        return None

    def newest_set(self) -> dict[str, StoredModel] | None:
        """Return the latest embedding with both classifiers fully saved, plus those classifiers, keyed by kind."""
        for embedding in self._versions("embedding"):
            models = {
                "embedding": embedding,
                **{kind: self.find(kind, embedding.card.uid) for kind in CLASSIFIERS},
            }
            if all(models.values()):
                return models
        return None

    def require(self, kind: str, embedding_uid: str | None = None) -> StoredModel:
        """Like ``find``, but raise ``FileNotFoundError`` if no model matches."""
        stored = self.find(kind, embedding_uid)
        if stored is None:
            embedding_clause = (
                f" that rests on {embedding_uid}" if embedding_uid else ""
            )
            raise FileNotFoundError(
                f"{self.folder} holds no usable {kind} model{embedding_clause}; train one first"
            )
        return stored

    def save(
        self,
        kind: str,
        fitted: FittedModel,
        embedding_uid: str | None = None,
        split: str = UNKNOWN_ROWS,
    ) -> StoredModel:
        """Save a new version and return the stored model."""
        uid = f"{kind}-{uuid.uuid4().hex[:12]}"

        def write_version(folder: str) -> None:
            table_dir = table_path(folder, TABLES[kind])
            fitted.table.hint("rebalance").write.parquet(table_dir)
            table_bytes = files.total_bytes(self.spark, table_dir)
            training_metadata = (
                fitted.n_rows,
                fitted.parameters,
                fitted.trials,
                split,
                bool(fitted.trials),
            )
            card = ModelCard(uid, embedding_uid or uid, table_bytes, *training_metadata)
            files.write_text(
                self.spark,
                f"{folder}/{_MODEL_CARD_FILE}",
                json.dumps(asdict(card), indent=2),
            )

        return replace(
            self._open(
                kind,
                publish_version(self.spark, f"{self.folder}/{kind}", write_version),
            ),
            is_new=True,
        )

    def adopt_embedding(self, vectors_df: DataFrame) -> StoredModel:
        """Import external word vectors as a new embedding version, unless the latest one has the same checksum."""
        checksum = vectors_df.selectExpr("bit_xor(xxhash64(word, vector))").first()[0]
        provenance = {"adopted_with_checksum": checksum}
        latest = self.find("embedding")
        if latest and latest.card.parameters == provenance:
            return latest
        return self.save(
            "embedding", FittedModel(vectors_df, n_rows=0, parameters=provenance)
        )

    def _open(self, kind: str, version_dir: str) -> StoredModel | None:
        """Open a version, or return None if it is incomplete, e.g. after an interrupted copy or non-atomic rename."""
        card_path = f"{version_dir}/{_MODEL_CARD_FILE}"
        table_dir = table_path(version_dir, TABLES[kind])
        if not (
            files.exists(self.spark, card_path) and files.exists(self.spark, table_dir)
        ):
            return None
        try:
            card = ModelCard(**json.loads(files.read_text(self.spark, card_path)))
        except json.JSONDecodeError:
            return None
        is_complete = files.total_bytes(self.spark, table_dir) == card.table_bytes
        return StoredModel(self.spark, kind, version_dir, card) if is_complete else None
