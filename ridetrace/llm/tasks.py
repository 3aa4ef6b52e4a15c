"""Helpers for running NumPy code inside Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[pa.Array | np.ndarray | list]

DOC_KEY_TYPE = "struct<id: bigint, version: int>"
DOC_KEY_DDL = f"doc {DOC_KEY_TYPE}"

_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_SUM_CHUNK_SIZE = 1 << 13


def iter_slices(
    *columns: pa.Array, limit: int = _SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split equal-length columns at row boundaries into slices of about ``limit`` bytes."""
    row_sizes = np.full(len(columns[0]), _ROW_OVERHEAD_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // limit, prepend=-1))
    for start, end in pairwise([*slice_starts.tolist(), len(row_sizes)]):
        yield [column[start:end] for column in columns]


def apply_batched_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to slices of ``inputs`` as an Arrow UDF that returns ``return_type``."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                yield func(*columns)

    compute.__name__ = getattr(func, "__name__", "compute")
    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF in each filter.
    return F.arrow_udf(compute, return_type).asNondeterministic()(*inputs)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in the order of ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches):
        for columns in func(batches):
            if len(columns[0]):
                typed_columns = zip(columns, arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [_to_arrow_array(*column) for column in typed_columns], arrow_schema
                )

    compute.__name__ = getattr(func, "__name__", "compute")
    return df.mapInArrow(compute, schema)


def map_slices(
    df: DataFrame, func: Callable[..., Columns], ddl: str, limit: int = _SLICE_BYTES
) -> DataFrame:
    """Call ``func`` with the columns of each slice of ``df``. Its output must match ``ddl``."""

    def process_slices(batches):
        for batch in batches:
            for columns in iter_slices(*batch.columns, limit=limit):
                yield func(*columns)

    return map_partitions(df, process_slices, ddl)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per row of ``matrix``."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def cogroup_cells(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Call ``func`` once per ``cell`` with its build-side rows and a stream of its probe-side rows.

    The grouping key ``cell`` is a struct of non-null numbers or strings. ``visitor`` is true for
    probe-side rows and false for build-side rows. Only the build side is held in memory, so the
    caller must bound its size. Cells without build-side rows are skipped.
    """

    def process_cells(batches):
        for _, groups in groupby(_iter_cell_groups(batches), itemgetter(0)):
            build_batches, probe_batches = [], iter(())
            for _, is_probe, batch in groups:
                if is_probe:
                    probe_batches = chain([batch], map(itemgetter(2), groups))
                    break
                build_batches.append(batch)
            if build_batches:
                yield from func(pa.concat_batches(build_batches), probe_batches)

    sorted_df = df.repartition("cell").sortWithinPartitions("cell", "visitor")
    return map_partitions(sorted_df, process_cells, ddl)


def _iter_cell_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    for batch in filter(len, batches):
        columns = [*batch["cell"].flatten(), batch["visitor"]]
        keys = [column.to_numpy(zero_copy_only=False) for column in columns]
        boundaries = (
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            *cell, is_probe = (key[start] for key in keys)
            yield tuple(cell), is_probe, batch[start:end]


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    fan_in: int = 1024,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` computes for each partition.

    The vectors are split into chunks and summed on the executors, so the driver collects only one
    vector. Groups of ``fan_in`` partitions are pre-aggregated, as in a tree reduction, so that no
    task has to read a chunk from every partition.
    """

    def emit_chunks(batches):
        first_batch = next(batches, None)
        if first_batch is not None:
            vector = func(chain([first_batch], batches))
            group = TaskContext.get().partitionId() // fan_in
            for start in range(0, size, _SUM_CHUNK_SIZE):
                chunk = vector[start : start + _SUM_CHUNK_SIZE]
                if chunk.any():
                    yield [group], [start], [chunk.dtype.str], [chunk.tobytes()]

    def sum_chunks(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for group, start, dtype, chunk in zip(*batch.columns):
                values = np.frombuffer(chunk.as_buffer(), dtype.as_py()).astype(
                    np.float64
                )
                key = group.as_py(), start.as_py()
                sums[key] = sums.get(key, 0) + values
        for (_, start), values in sums.items():
            yield [0], [start], [values.dtype.str], [values.tobytes()]

    ddl = "group int, start int, kind string, chunk binary"
    partial_sums = map_partitions(
        map_partitions(df, emit_chunks, ddl).repartition("group", "start"),
        sum_chunks,
        ddl,
    )
    total = np.zeros(size)
    for _, start, _, chunk in map_partitions(
        partial_sums.repartition("start"), sum_chunks, ddl
    ).collect():
        total[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(chunk)
    return total
