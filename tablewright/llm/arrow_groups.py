"""Groups of sorted rows inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches that end where a group ends, with the first row of each group and the batch's length.

    The rows of a group have equal integer ``keys`` and follow each other."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        new = np.ones(len(rows), dtype=bool)
        values = [rows[k].to_numpy(zero_copy_only=False) for k in keys]
        new[1:] = np.any([v[1:] != v[:-1] for v in values], axis=0)
        starts = np.flatnonzero(new).tolist()
        if starts[-1]:
            yield rows.slice(0, starts[-1]), starts
        held = rows.slice(starts[-1])
    if held is not None:
        yield held, [0, len(held)]
