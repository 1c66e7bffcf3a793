"""Tests for moodline."""
