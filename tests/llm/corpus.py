"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from streamtable.llm.datasets import DATASETS
from streamtable.plans.index import get_equivalent_sql
from tests.comparing import assert_rows, collect_tuples

EDGE_CASE_TEXTS = [None, "", " \n\t", "?!", "x", "x", "😀 İß ǅ", "a\x00b c"]

# Column names used internally by the operators and their helpers.
CONFLICTING_COLUMNS = (
    "row key id size digest label turn count block node spread head kind start end value owner "
    "weight copies keeper at rule row_no _salt _slice"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de fi go hu ja ke li mo nu pa re"
) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts (index as ID) or tuples (right-padded with nulls)."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows_with_ids]
    return spark.createDataFrame(padded_rows, DATASETS["documents"])


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a map column, a dotted column name, and columns that collide with internal names."""
    extra_columns = dict.fromkeys(
        {*CONFLICTING_COLUMNS, *names} - set(df.columns), lit("mine")
    )
    return df.withColumns({**extra_columns, "a.b": lit("mine"), "tags": create_map()})


def write(spark: SparkSession, data_dir: Path, name: str, rows) -> str:
    """Write a DataFrame or tuples as a Parquet dataset and return the data directory."""
    df = (
        rows
        if isinstance(rows, DataFrame)
        else spark.createDataFrame(rows, DATASETS[name])
    )
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_plan_matches_sql(spark: SparkSession, plan, data_dir: str) -> None:
    """Assert that the plan returns the same columns and rows as its equivalent SQL."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in (Path(data_dir, f"{name}.parquet") for name in DATASETS):
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        expected = pa.table(connection.sql(get_equivalent_sql(plan)))
    result = plan(spark, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))
