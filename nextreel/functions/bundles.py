"""Serialise batches of rows into compressed, columnar binary values (bundles).

Spark shuffles data row by row, using eight bytes per field. Bundling rows that go to the same
task reduces their shuffle size to a fraction of that.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq


def bundle(table: pa.Table, scattered: Sequence[str] = ()) -> bytes:
    """Serialise ``table`` to Parquet bytes. ``scattered`` lists high-cardinality integer columns."""
    leaf_paths = {
        field.name: _parquet_leaf_path(field.name, field.type) for field in table.schema
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=5,
        use_dictionary=[
            path for name, path in leaf_paths.items() if name not in scattered
        ],
        use_byte_stream_split=[leaf_paths[name] for name in scattered],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def decode_bundles(bundles: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialise a non-empty column of bundles into a single table."""
    files = (
        pq.ParquetFile(pa.BufferReader(blob.as_buffer()), pre_buffer=False)
        for blob in bundles
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)


def _parquet_leaf_path(path: str, dtype: pa.DataType) -> str:
    """Return the Parquet path of a column's leaf values, descending into nested lists."""
    return (
        _parquet_leaf_path(f"{path}.list.element", dtype.value_type)
        if pa.types.is_list(dtype)
        else path
    )
