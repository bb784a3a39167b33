"""Small pieces of the batches in which Spark hands texts to Python.

A batch has up to ten thousand texts.  What is made of each text can be many times
its size, so a task should hold that for a few texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], texts: int = 500, size: int = 1_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``texts`` rows and about ``size`` bytes in ``column``; longer texts come alone."""
    for batch in batches:
        bytes_ = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = bytes_[start - 1] if start else 0
            end = min(start + texts, max(start + 1, int(np.searchsorted(bytes_, before + size, "right"))))
            yield batch.slice(start, min(end, len(batch)) - start)
            start = end


def frames(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same for batches that come as data frames: at most ``rows`` of them at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]
