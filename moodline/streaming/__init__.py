"""Checkpointed streaming jobs for the live feed. Output is exactly-once across restarts for replayable sources."""
