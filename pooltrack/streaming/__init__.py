"""Structured Streaming jobs over landed feed files: running totals,
de-duplication and incremental parsing, all restartable from a checkpoint."""
