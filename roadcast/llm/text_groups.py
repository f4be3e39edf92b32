"""Texts of an Arrow batch in groups that fit in memory several times over."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def groups(batch: pa.Array, most: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of a batch in order, nulls as empty, in lists of about ``most`` characters; one empty list for no text."""
    texts, size = [], 0
    for value in batch:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield texts
            texts, size = [], 0
    if texts or not len(batch):
        yield texts
