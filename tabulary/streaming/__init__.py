"""Structured Streaming forms of the write paths: each job drains what is
available (``availableNow``), keeps its progress in a checkpoint, and writes
sinks that a restart or a replayed batch never duplicates."""
