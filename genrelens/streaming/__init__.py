"""Structured Streaming jobs that keep mentions, profiles and rankings current."""
