"""Aggregate a batch of stop times into one row per trip, collecting other columns into lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_within_batches(
    batches: Iterator[pa.RecordBatch], distinct: bool
) -> Iterator[pa.RecordBatch]:
    """Group each batch independently by its first column, sorting each group by the second."""
    for batch in filter(len, batches):
        keys, *columns = (_deduplicate_batch(batch) if distinct else batch).columns
        keys = keys.dictionary_encode(null_encoding="encode")
        group_ids = keys.indices.to_numpy()
        sort_indices = pa.array(
            np.lexsort((columns[0].to_numpy(zero_copy_only=False), group_ids))
        )
        offsets = np.append(0, np.cumsum(np.bincount(group_ids))).astype(np.int32)
        list_columns = (
            pa.ListArray.from_arrays(offsets, column.take(sort_indices))
            for column in columns
        )
        yield pa.record_batch(
            [keys.dictionary, *list_columns], names=batch.schema.names
        )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    indexed_table = pa.Table.from_batches([batch]).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    first_occurrences = indexed_table.group_by(
        batch.schema.names, use_threads=False
    ).aggregate([("row", "min")])
    return batch.take(np.sort(first_occurrences["row_min"].to_numpy()))
