"""Helpers for running Python UDFs and materializing results with bounded memory and disk usage."""

from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scorekeep.session import materialize, session_settings

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def use_small_batches() -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Text uses many times more memory once it is split into words or tokens.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_SIZE_KEY, None) is None:
        conf.set(ARROW_BATCH_SIZE_KEY, str(ARROW_BATCH_BYTES))


def _arrow_to_list(column: pa.Array) -> list:
    """Like `to_pylist`, but convert nested values one field at a time, which is much faster."""
    arrow_type = column.type
    if pa.types.is_list(arrow_type):
        items = iter(_arrow_to_list(column.flatten()))
        lengths = _arrow_to_list(column.value_lengths())
        return [
            None if length is None else list(islice(items, length))
            for length in lengths
        ]
    if not column.null_count:
        if pa.types.is_struct(arrow_type) and arrow_type.num_fields:
            field_names = [field.name for field in arrow_type]
            return [
                dict(zip(field_names, row))
                for row in zip(*map(_arrow_to_list, column.flatten()))
            ]
        if pa.types.is_integer(arrow_type) or pa.types.is_boolean(arrow_type):
            return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def make_batch_udf(
    func: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which maps one list per column to a list of results."""
    use_small_batches()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*map(_arrow_to_list, columns)), arrow_type)

    return arrow_udf(apply, spark_type)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which maps one row's values to a single result."""
    return make_batch_udf(lambda *columns: list(map(func, *columns)), return_type)


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, then clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        return materialize(rows)
