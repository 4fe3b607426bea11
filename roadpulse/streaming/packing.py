"""Serialize the input and output rows of a stateful function as NumPy records in one binary column.

``applyInPandasWithState`` converts each column of each group to and from pandas separately. For a series with
a few hundred rows, that takes several times as long as the function itself. Packing converts whole Arrow
batches instead.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StructType

from roadpulse.operators.sliding import ColumnArrays
from roadpulse.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, extended, make_schema

# Spark limits Arrow batches by row count rather than by size in bytes, so blocks must be small.
BLOCK_BYTES = 2_048

_RECORDS_COLUMN = "_records"
_NUMPY_TYPES = {LONG: np.int64, INT: np.int32, DOUBLE: np.float64, BOOLEAN: np.bool_}


class RecordCodec:
    """Encodes a schema's numeric and boolean columns as fixed-width records. Other columns stay separate."""

    def __init__(self, schema: StructType) -> None:
        self.schema = schema.toNullable()
        self.numbers = {
            field.name: _NUMPY_TYPES[field.dataType]
            for field in schema
            if field.dataType in _NUMPY_TYPES
        }
        self.others = [name for name in schema.names if name not in self.numbers]
        self.null_flags = {
            field.name: f"{field.name} is null"
            for field in schema
            if field.dataType in (LONG, INT)
        }
        self.layout = np.dtype(
            [
                *self.numbers.items(),
                *[(flag, np.bool_) for flag in self.null_flags.values()],
            ]
        )
        array_types = {name: ArrayType(schema[name].dataType) for name in self.others}
        self.block_schema = make_schema(
            **{_RECORDS_COLUMN: BinaryType()}, **array_types
        )

    def packed(
        self, df: DataFrame, preprocess: Callable[[ColumnArrays], ColumnArrays] = dict
    ) -> DataFrame:
        """Pack the numeric and boolean columns into one record per row, after applying ``preprocess`` to each batch."""
        passthrough_schema = df.drop(*self.numbers).schema.toNullable()

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = {
                    name: batch[name].to_numpy(zero_copy_only=False)
                    for name in self.numbers
                }
                buffer = pa.py_buffer(self._as_bytes(preprocess(arrays), len(batch)))
                records = pa.Array.from_buffers(
                    pa.binary(self.layout.itemsize), len(batch), [None, buffer]
                )
                yield batch.select(passthrough_schema.names).append_column(
                    _RECORDS_COLUMN, records.cast(pa.binary())
                )

        return df.mapInArrow(
            pack, extended(passthrough_schema, **{_RECORDS_COLUMN: BinaryType()})
        )

    def columns(self, pdfs: Iterable[pd.DataFrame]) -> ColumnArrays:
        """Decode one group of :meth:`packed` rows into column arrays. As in pandas, numeric nulls become NaN."""
        pdfs = list(pdfs)
        records = np.frombuffer(
            b"".join([b"".join(pdf[_RECORDS_COLUMN].to_numpy()) for pdf in pdfs]),
            self.layout,
        )
        arrays = {name: records[name].copy() for name in self.numbers}
        for name, flag in self.null_flags.items():
            if records[flag].any():
                arrays[name] = np.where(records[flag], np.nan, arrays[name])
        return arrays | {
            name: np.concatenate([pdf[name].to_numpy() for pdf in pdfs])
            for name in self.others
        }

    def blocks(
        self, chunks: Iterable[ColumnArrays], **constants: object
    ) -> Iterator[pd.DataFrame]:
        """Encode a stateful function's output as ``block_schema`` rows, zero-filling missing record fields."""
        record_size = self.layout.itemsize
        blocks = {name: [] for name in self.block_schema.names}
        block_rows = max(BLOCK_BYTES // record_size, 1)
        for chunk in chunks:
            if starts := range(0, len(chunk["ts"]), block_rows):
                buffer = self._as_bytes(chunk | constants, len(chunk["ts"]))
                blocks[_RECORDS_COLUMN] += [
                    buffer[start * record_size : (start + block_rows) * record_size]
                    for start in starts
                ]
                for name in self.others:
                    blocks[name] += [
                        chunk[name][start : start + block_rows].tolist()
                        for start in starts
                    ]
        if blocks[_RECORDS_COLUMN]:
            yield pd.DataFrame(blocks)

    def unpacked(self, blocks: DataFrame) -> DataFrame:
        """Decode the output of :meth:`blocks` into rows. As in pandas, NaN is treated as null."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = np.frombuffer(
                    b"".join(batch[_RECORDS_COLUMN].to_numpy(zero_copy_only=False)),
                    self.layout,
                )
                null_masks = {
                    name: records[flag].copy() for name, flag in self.null_flags.items()
                }
                columns = {name: batch[name].flatten() for name in self.others}
                for name in self.numbers:
                    columns[name] = pa.array(
                        records[name].copy(),
                        mask=null_masks.get(name),
                        from_pandas=True,
                    )
                yield pa.record_batch(
                    {name: columns[name] for name in self.schema.names}
                )

        return blocks.mapInArrow(unpack, self.schema)

    def _as_bytes(self, arrays: ColumnArrays, n_rows: int) -> bytes:
        records = np.zeros(n_rows, self.layout)
        for name in self.numbers.keys() & arrays.keys():
            values = np.asarray(arrays[name])
            if name in self.null_flags and values.dtype.kind != "i":
                records[self.null_flags[name]] = is_null = pd.isna(values)
                values = np.where(is_null, 0, values)
            records[name] = values
        return records.tobytes()
