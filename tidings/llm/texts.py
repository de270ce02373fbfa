"""Reading text columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def each(texts: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column one after another, so that a batch of long ones is never copied whole."""
    return (text.as_py() for text in texts)
