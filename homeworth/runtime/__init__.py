"""Spark execution helpers for partitioning, checkpointing and concurrent job submission."""
