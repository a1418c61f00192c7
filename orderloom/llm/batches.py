"""Apply vectorized functions to a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.columns import Workspace, expand_struct

SLICE_BYTES = 2**19
BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def annotate(
    docs: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    func: Callable[..., Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `docs` without a shuffle, replacing any with the same name.

    `func` takes one Arrow array per input and returns one array or list per new column. The first
    input holds strings or lists; each call receives about `slice_bytes` of it, in whole rows.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first = batch.field(0)
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(first.type)
                else pc.binary_length
            )
            for start, stop in slices(
                length_fn(first).fill_null(0).to_numpy(), slice_bytes
            ):
                results = func(*batch[start:stop].flatten())
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    _limit_batch_size(docs)
    input_struct = F.struct(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs))
    )
    workspace = Workspace(docs, arguments=input_struct)
    result_df = workspace.rows.select(
        "*", expand_struct(F.arrow_udf(process_batches, output_type)("arguments"))
    )
    return workspace.finish(result_df, *output_type.names)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable], schema: pa.Schema
) -> DataFrame:
    """Run `mapInArrow` with small batches, releasing unused Arrow memory after each partition."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _limit_batch_size(df)
    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def _limit_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batch size, unless a limit is already configured.

    Several copies of each batch are held off-heap, and the default limit is 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into consecutive index ranges totalling at most `limit` plus the last item."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given offsets into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 512
) -> Iterator[tuple]:
    """Yield a partition's rows as tuples, converting `chunk_size` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(col.to_pylist() for col in batch.slice(start, chunk_size).columns)
            )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.record_batch(list(zip(*rows)) or [[]] * len(schema), schema=schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
