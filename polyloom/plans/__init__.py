"""Helpers for controlling Spark plans: lineage truncation, optimizer barriers and replayable transformation steps."""
