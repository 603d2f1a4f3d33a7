"""Groups of rows inside a task, read from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal ``keys`` in a sorted stream of batches."""
    carried = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([carried, rows]).combine_chunks() if carried is not None else rows
        if not len(rows):
            continue
        change = np.zeros(len(rows) - 1, bool)
        for key in keys:
            values = rows[key].to_numpy()
            change |= values[1:] != values[:-1]
        bounds = [0, *(np.flatnonzero(change) + 1).tolist()]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield rows.slice(a, b - a)
        carried = rows.slice(bounds[-1])
    if carried is not None and len(carried):
        yield carried
