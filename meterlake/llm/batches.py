"""Run NumPy code over Arrow batches in slices of bounded size."""

from __future__ import annotations

import typing
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterlake.llm.columns import evaluate_once, unique_column_name

# Intermediate arrays use tens of bytes per byte of text, so the slice size bounds worker memory.
SLICE_SIZE = 2 << 20


def slice_bounds(
    values: pa.Array, limit: int = SLICE_SIZE
) -> Iterator[tuple[int, int]]:
    """Split a string or list array into row ranges with a total length of about ``limit`` each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    return run_bounds(np.cumsum(lengths, dtype=np.int64) // limit)


def run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal ``keys``."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return zip([0, *boundaries], [*boundaries, len(keys)] if len(keys) else [])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def with_computed_columns(
    df: DataFrame,
    inputs: list[Column],
    schema: str,
    compute: Callable[..., Mapping[str, typing.Any]],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``compute`` receives one Arrow array per input, sliced by the size of the first, and returns one
    sequence of values per new column. The other columns of ``df`` stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    # Spark infers the UDF type from these type hints and only recognizes typing.Iterator.
    def compute_slices(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, end in slice_bounds(arrays[0], slice_size):
                values = compute(*(array[start:end] for array in arrays))
                columns = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(
            result_col,
            evaluate_once(F.arrow_udf(compute_slices, result_type)(input_struct)),
        )
        .withColumns({name: F.col(result_col)[name] for name in result_type.names})
        .drop(result_col)
    )
