"""Build small test inputs from Python rows."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streamtable.functions.times import EPOCH, to_micros, utc
from streamtable.schemas import USER_FIELDS, Schema
from streamtable.sources.datasets import DATASETS

NOON = utc(2024, 2, 26, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def make_arrow_table(schema: Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: Schema | str, rows) -> DataFrame:
    """Build a DataFrame from ``rows``. The schema may be a ``"name type, name type"`` string."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_dataset(data_dir, name: str, rows, n_files: int = 1) -> None:
    """Append ``rows`` to a dataset, distributed round-robin across ``n_files`` new files."""
    dataset_dir = Path(data_dir, f"{name}.parquet")
    dataset_dir.mkdir(exist_ok=True)
    start_index = len(list(dataset_dir.iterdir()))
    for index in range(n_files):
        table = make_arrow_table(DATASETS[name], rows[index::n_files])
        pq.write_table(table, dataset_dir / f"part-{start_index + index}.parquet")


def make_user(**overrides) -> dict:
    """Build a synthetic user record with every field populated."""
    defaults = {name: f"some {name}" for name in USER_FIELDS}
    return {**defaults, "email": "ada@post.example", "post_code": "12345", **overrides}


def make_message(offset: int, value, timestamp=NOON, partition: int = 0) -> dict:
    """Build a topic message from bytes, a string or a dict to serialize as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "signups",
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "msg_timestamp": timestamp,
        "timestamp_type": 0,
    }


def write(
    offset: int, created_at=NOON, written_at=None, partition: int = 0, **fields
) -> dict:
    """Build a row for the user table's write log."""
    year, month, day = created_at.date().isoformat().split("-")
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "created_at": created_at,
        "written_at": written_at or created_at,
        "year": year,
        "month": month,
        "day": day,
        **fields,
    }


def make_event(
    event_id, user_id, event_type, event_time, arrived=None, **event_data
) -> dict:
    """Build a user event record. The arrival time defaults to the event time."""
    return {
        "event_id": str(event_id),
        "user_id": user_id,
        "event_type": event_type,
        "event_data": event_data,
        "event_ms": to_micros(event_time - EPOCH) // 1000,
        "created_at": arrived or event_time,
    }
