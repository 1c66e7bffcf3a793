"""Synthetic tweets whose words determine their sentiment label, with 10% label noise."""

import random
from datetime import UTC, datetime, timedelta

POSITIVE = "love good great happy awesome nice".split()
NEGATIVE = "sad bad hate sick awful tired".split()
NEUTRAL = "day time work home night going today back want see".split()

HAPPY = "love good, great nice day time work"
GLOOMY = "sad bad hate sick day time work"


def generate_tweets(n: int, seed: int) -> list[tuple[int, str]]:
    """Generate ``n`` (label, text) pairs."""
    rng, tweets = random.Random(seed), []
    for _ in range(n):
        sentiment = rng.randrange(2)
        words = (
            rng.choices(POSITIVE if sentiment else NEGATIVE, k=4)
            + rng.choices(NEUTRAL, k=3)
            + ["the"]
        )
        rng.shuffle(words)
        tweets.append(
            (
                sentiment if rng.random() < 0.9 else 1 - sentiment,
                " ".join(words) + rng.choice(["", "!", " @ann"]),
            )
        )
    return tweets


def tables() -> dict[str, list[tuple]]:
    """Return rows for the training input tables, keyed by table name."""
    start = datetime(2025, 3, 9, tzinfo=UTC)
    csv_lines = [
        "id,label,text",
        *(
            f"{i},{label},{text}"
            for i, (label, text) in enumerate(generate_tweets(700, 2))
        ),
    ]
    return {
        "labelled_tweets": [
            (i + 1, label, text)
            for i, (label, text) in enumerate(generate_tweets(900, 1))
        ],
        "corpus_lines": [
            ("planted.csv", i + 1, line) for i, line in enumerate(csv_lines)
        ],
        "audited_tweets": [
            (text, 1, 1, 1, label) for label, text in generate_tweets(400, 3)
        ],
        "tweet_stream": [
            (i + 1, start + timedelta(minutes=i), None, text)
            for i, (_, text) in enumerate(generate_tweets(300, 4))
        ],
    }
