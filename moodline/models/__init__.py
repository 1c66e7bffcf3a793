"""Training, tuning, persistence and scoring for the word embedding and the two classifiers.

Every model is stored as a plain Parquet table, so newly trained and pretrained models load and score the same way.
"""
