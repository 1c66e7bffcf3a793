"""Jobs that score tables with the pretrained embedding, logistic regression and random forest in the data directory.

If ``models`` is given, the latest models in that directory are used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import utc_day
from moodline.functions.columns import named_exprs
from moodline.functions.scores import DEFAULT_THRESHOLD, predict
from moodline.functions.text import handles
from moodline.models.scoring import Scorer
from moodline.operators.cleaning import FLAGS
from moodline.operators.confusion import (
    OUTCOMES,
    QUALITY_METRICS,
    count_outcomes,
    prediction_columns,
    with_quality_metrics,
)
from moodline.operators.groups import top_n_per_group, deduplicate_with_counts
from moodline.operators.joins import Lookup
from moodline.sources.feeds import read_feed
from moodline.sources.scratch import scratch_path
from moodline.sources.tables import read_labelled, read_tweets
from moodline.sources.versions import store_table


def embed_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table for the full corpus, and return it with one row per tweet and feature."""
    embedded = Scorer.pretrained(spark, data_dir, classifiers=()).embed(
        read_tweets(spark, data_dir), flags=True
    )
    feature_table = embedded.select("item_id", "label", "tokens", *FLAGS, "features")
    exploded = store_table(
        feature_table, output or scratch_path(spark, "features")
    ).selectExpr("item_id", "posexplode(features)")
    return exploded.selectExpr("item_id", "pos + 1 AS feature_no", "col AS value")


def predict_sentiment(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Return both classifiers' scores and predictions for every non-empty line of the feed."""
    scored = Scorer.pretrained(spark, data_dir, models=models).score(
        read_feed(spark, data_dir)
    )
    return scored.select(
        "line_id", "score_logreg", "score_forest", "pred_logreg", "pred_forest"
    )


def evaluate_stored_models(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Return each classifier's best threshold and its metrics on the labelled corpus, which must be held-out data."""
    scorer = Scorer.pretrained(spark, data_dir, models=models)
    metrics = scorer.evaluate(scorer.score(read_labelled(spark, data_dir)))
    return metrics.select("model", "threshold", *OUTCOMES, *QUALITY_METRICS, "pr_area")


def predict_tuned_threshold(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Classify the feed at thresholds tuned on the labelled corpus, and flag predictions that would differ at 0.5."""
    scorer = Scorer.pretrained(spark, data_dir, models=models)
    thresholds = dict(
        scorer.evaluate(scorer.score(read_labelled(spark, data_dir)))
        .select("model", "threshold")
        .collect()
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {thresholds.get(name, DEFAULT_THRESHOLD)!r}D"
        for name in scorer.classifiers
    )
    scores = scorer.by_model(scorer.score(read_feed(spark, data_dir)), "line_id")
    with_threshold = scores.selectExpr(
        "line_id", "model", f"CASE model {when_clauses} END AS threshold", "score"
    )
    prediction = predict(with_threshold["score"], with_threshold["threshold"])
    return with_threshold.withColumns(
        {
            "prediction": prediction,
            "changed": prediction != predict(with_threshold["score"]),
        }
    )


def metrics_by_flags(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute each classifier's metrics for every combination of the mention, repetition and exclamation flags."""
    scorer = Scorer.pretrained(spark, data_dir, models=models)
    scored = scorer.score(read_labelled(spark, data_dir), flags=True)
    counts = count_outcomes(scored, prediction_columns(*scorer.classifiers), by=FLAGS)
    return with_quality_metrics(counts.select("model", *FLAGS, *OUTCOMES))


def worst_errors(
    spark: SparkSession, data_dir: str, n: int = 100, models: str | None = None
) -> DataFrame:
    """Return the ``n`` most confidently misclassified tweets per classifier and label. Many are mislabelled."""
    scorer = Scorer.pretrained(spark, data_dir, models=models)
    scores = scorer.by_model(
        scorer.score(read_labelled(spark, data_dir)), "item_id", "label", "text"
    )
    misclassified = scores.filter("prediction != label")
    confidence_order = "if(label = 0, -score, score), item_id"
    ranked = top_n_per_group(
        misclassified, ["model", "label"], confidence_order, n, "error_rank"
    )
    return ranked.select("model", "label", "error_rank", "item_id", "text", "score")


def top_mentions_by_day(
    spark: SparkSession, data_dir: str, n: int = 10, models: str | None = None
) -> DataFrame:
    """Return each day's ``n`` most mentioned handles, with the share of positive lines among those mentioning them.

    Handles are ranked by count first, so only the distinct texts mentioning the top handles are shuffled and scored.
    """
    lines = read_feed(spark, data_dir).filter("contains(text, '@')")
    mentions = lines.select(
        utc_day(lines["received_at"]).alias("day"),
        F.explode(handles(lines["text"])).alias("handle"),
        "text",
    )
    counts = mentions.groupBy("day", "handle").agg(*named_exprs(n_lines="count(*)"))
    top_handles = Lookup(
        top_n_per_group(counts, ["day"], "n_lines DESC, handle", n, "handle_rank"),
        "day",
        "handle",
    )
    scored = Scorer.pretrained(spark, data_dir, models=models).score(
        deduplicate_with_counts(top_handles.join(mentions))
    )
    return scored.groupBy("day", "handle_rank", "handle", "n_lines").agg(
        *named_exprs(
            n_texts="count(*)",
            share_logreg="sum(n_rows * pred_logreg) / n_lines",
            share_forest="sum(n_rows * pred_forest) / n_lines",
        )
    )
