"""Structured Streaming versions of the cleaning, running totals, watermark windows,
incremental star schema and change-feed merge."""

__all__ = [
]
