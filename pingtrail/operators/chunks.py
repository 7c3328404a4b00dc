"""Map-side processing in bounded chunks to reduce shuffle size.

A scan task can read many millions of pings, and sorting the whole partition would spill to disk. Results do not
depend on chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 64 * 1024 * 1024
_BATCH_ROWS = 10_000


def take_rows_per_chunk(
    df: DataFrame, select_indices: Callable[[pa.Table], pa.Array]
) -> DataFrame:
    """Return the rows of each chunk at the indices given by ``select_indices``, in that order."""
    chunk_bytes, batch_rows = CHUNK_BYTES, _BATCH_ROWS

    def flush(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        indices = select_indices(chunk)
        for start in range(0, len(indices), batch_rows):
            yield from chunk.take(indices[start : start + batch_rows]).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from flush(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush(buffer)

    return df.mapInArrow(process_partition, df.schema)


def cluster_rows_by_device(df: DataFrame) -> DataFrame:
    """Make each device's rows contiguous within a chunk, so that the long device ids compress well in a shuffle."""
    return take_rows_per_chunk(
        df,
        lambda chunk: pc.sort_indices(
            chunk["caid"].combine_chunks().dictionary_encode().indices
        ),
    )
