"""Helpers for texts that reach Python workers in batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all other characters as they are."""
    return text.encode().translate(_LOWER).decode()


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Slices of each batch, so that only a few texts at a time exist as Python
    objects; memory that Arrow has kept for reuse is given back at the end."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()
