"""Structured Streaming jobs: running word counts, running flight altitude means,
de-duplication of the feed, late-cutoff departure counts and file-by-file loading.

Every job keeps its progress (source offsets and operator state) in a checkpoint folder,
so a stopped query restarts where it left off without skipping or re-counting input.
"""

__all__ = [
]
