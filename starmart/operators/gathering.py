"""Rebalancing rows by output file before a large write.

A row-based shuffle moves about three times the bytes of the resulting Parquet files. To reduce that, each task packs
the rows for one file into a compressed columnar payload. Spark still partitions the payloads, and splits or coalesces
the partitions by size.

The more output files there are, the fewer rows a task has for each. A payload's Parquet footer and page headers are
larger than a hundred compressed rows, so the payload is compressed as a whole rather than per column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Below this row count, packing is not worth the cost of starting Python workers.
_MIN_ROWS_TO_PACK = 1_000_000
# Smaller payloads are not worth the footer overhead. Larger ones compress no better and need more memory to unpack.
_FEWEST_PARCEL_ROWS = 32
_MOST_PARCEL_ROWS = 100_000
_COMPRESSION_LEVEL, _SIZE_BYTES = 6, 8
# Bytes of input a task buffers at a time.
_HELD_BYTES = 64 << 20
_PACKED_COLUMN = "_parcel"


def rebalance_by(
    df: DataFrame, partition_cols: Sequence[str], expected_rows: int
) -> DataFrame:
    """Rebalance `df` by the integer `partition_cols`. `expected_rows` only decides whether rows are packed first."""
    if expected_rows < _MIN_ROWS_TO_PACK or not partition_cols:
        return df.hint("rebalance", *partition_cols)
    sort_keys = [(name, "ascending") for name in partition_cols]
    max_rows = _MOST_PARCEL_ROWS

    def pack_table(table: pa.Table) -> list[pa.RecordBatch]:
        """Pack each chunk of a group into a payload on the chunk's first row. Small chunks stay unpacked."""
        sorted_table = table.sort_by(sort_keys)
        row_indices = []
        payloads = []
        start = 0
        counts = (
            table.group_by([*partition_cols])
            .aggregate([([], "count_all")])
            .sort_by(sort_keys)["count_all"]
            .to_pylist()
        )
        for chunk_size in (
            min(remaining, max_rows)
            for count in counts
            for remaining in range(count, 0, -max_rows)
        ):
            if chunk_size < _FEWEST_PARCEL_ROWS:
                row_indices += range(start, start + chunk_size)
                payloads += [None] * chunk_size
            else:
                payload_rows = sorted_table.slice(start + 1, chunk_size - 1)
                sink = pa.BufferOutputStream()
                write_options = {
                    "use_dictionary": False,
                    "write_statistics": False,
                    "store_schema": False,
                }
                pq.write_table(payload_rows, sink, compression="none", **write_options)
                uncompressed = sink.getvalue()
                compressed = pa.Codec("zstd", _COMPRESSION_LEVEL).compress(
                    uncompressed, asbytes=True
                )
                row_indices.append(start)
                payloads.append(uncompressed.size.to_bytes(_SIZE_BYTES) + compressed)
            start += chunk_size
        return (
            sorted_table.take(row_indices)
            .append_column(_PACKED_COLUMN, pa.array(payloads, pa.binary()))
            .to_batches()
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffered_batches.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _HELD_BYTES:
                yield from pack_table(pa.Table.from_batches(buffered_batches))
                buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield from pack_table(pa.Table.from_batches(buffered_batches))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield (inline_rows := batch.drop_columns(_PACKED_COLUMN))
            for payload in batch[_PACKED_COLUMN].drop_null():
                buffer = payload.as_buffer()
                uncompressed = pa.decompress(
                    buffer[_SIZE_BYTES:], int.from_bytes(buffer[:_SIZE_BYTES]), "zstd"
                )
                payload_batches = pq.ParquetFile(
                    pa.BufferReader(uncompressed)
                ).iter_batches(10_000, use_threads=False)
                yield from (
                    payload_batch.cast(inline_rows.schema)
                    for payload_batch in payload_batches
                )

    fields = df.schema.toNullable().fields
    packed_df = df.mapInArrow(
        pack, StructType([*fields, StructField(_PACKED_COLUMN, BinaryType())])
    )
    return packed_df.hint("rebalance", *partition_cols).mapInArrow(
        unpack, StructType(fields)
    )
