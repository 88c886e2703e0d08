"""Binary search in an array column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_rank_in(
    df: DataFrame, array_col: str, value_col: str, max_size: int, output_col: str
) -> DataFrame:
    """Add the count of elements less than ``value_col`` in an ascending array; 0 for a null array.

    Each search step is a separate projection. Unlike a loop in a higher-order function, these
    support whole-stage codegen. Do not filter on the result: Spark would inline every step.
    """
    rank = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        exceeds_pivot = get(array_col, rank + 2**bit - 1) < col(value_col)
        df = df.withColumn(
            output_col, when(exceeds_pivot, rank + 2**bit).otherwise(rank)
        )
    return df
