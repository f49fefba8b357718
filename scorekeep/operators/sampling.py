"""Per-row sampling without replacement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from scorekeep.functions.draws import draw_integer


def with_distinct_samples(
    df: DataFrame, output_col: str, key: Column, sample_size: int, population_size: int
) -> DataFrame:
    """Add the array `output_col` of `sample_size` distinct indexes below `population_size`.

    The array is padded with nulls if the population is too small. Each draw samples from the
    remaining indexes and is mapped back to the full range by skipping over earlier draws in reverse
    order. The cost is independent of the population size.
    """
    draw_cols = [f"_draw_{i}" for i in range(min(sample_size, population_size))]
    for i, draw_col in enumerate(draw_cols):
        df = df.withColumn(
            draw_col, draw_integer(key, f"pick {i}", 0, population_size - i - 1)
        )
    for i in reversed(range(len(draw_cols) - 1)):
        earlier_draw = col(draw_cols[i])
        df = df.withColumns(
            {
                draw_col: col(draw_col) + (col(draw_col) >= earlier_draw).cast("int")
                for draw_col in draw_cols[i + 1 :]
            }
        )
    null_padding = [lit(None).cast("int")] * (sample_size - len(draw_cols))
    return df.withColumn(output_col, array(*draw_cols, *null_padding)).drop(*draw_cols)
