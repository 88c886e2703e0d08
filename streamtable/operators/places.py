"""Location enrichment by post code lookup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from streamtable.operators.joins import lookup_join


def with_location(df: DataFrame, post_codes: DataFrame) -> DataFrame:
    """Add the city, region and population for each ``post_code``, plus a ``matched`` flag."""
    locations = post_codes.select(lit(True).alias("matched"), "*")
    return lookup_join(df, locations, ["post_code"]).withColumn(
        "matched", isnotnull("matched")
    )
