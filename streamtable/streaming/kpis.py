"""Sliding-window event counts, errors and revenue, exact regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.numbers import MONEY, total
from streamtable.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    to_micros,
    micros_between,
)
from streamtable.operators.events import is_event_type, purchase_amount, with_event_time
from streamtable.schemas import USER_EVENT_SCHEMA
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, TableSpec
from streamtable.streaming.runner import cached, start_stream

WINDOW_WIDTH = 10 * MINUTE
WINDOW_SLIDE = 5 * MINUTE

_WINDOW_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp"}
_MEASURE_COLUMNS = {
    "n_events": "bigint",
    "n_errors": "bigint",
    "n_purchases": "bigint",
    "revenue": MONEY,
}
KPIS_SPEC = TableSpec({**_WINDOW_COLUMNS, **_MEASURE_COLUMNS}, key=("window_start",))

_COUNTED_EVENTS_SPEC = TableSpec(
    {
        "event_id": "string",
        "event_time": "timestamp",
        "is_error": "boolean",
        "is_purchase": "boolean",
        "amount": "decimal(14,2)",
        "arrival_date": "date",
    },
    key=("event_id",),
    partition_by=("arrival_date",),
)


def with_kpi_facts(events_df: DataFrame) -> DataFrame:
    """Add the KPI input columns ``is_error``, ``is_purchase`` and ``amount``."""
    flags = {f"is_{name}": is_event_type(name) for name in ("error", "purchase")}
    return events_df.withColumns({**flags, "amount": purchase_amount()})


def compute_window_kpis(
    events_df: DataFrame, width: timedelta, slide: timedelta
) -> DataFrame:
    """Aggregate KPIs per window from deduplicated events with ``event_time`` and the KPI inputs."""
    kpis_df = events_df.groupBy(
        window("event_time", format_interval(width), format_interval(slide))
    ).agg(
        count("*").alias("n_events"),
        count_if("is_error").alias("n_errors"),
        count_if("is_purchase").alias("n_purchases"),
        total("amount").cast(MONEY).alias("revenue"),
    )
    return kpis_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *_MEASURE_COLUMNS
    )


class LiveKpis:
    """Updates ``kpis`` after every micro-batch, including open windows, counting each event once.

    An event is counted if its event time and arrival time differ by at most ``tolerance``;
    otherwise it is quarantined. Unlike a watermark, this rule is deterministic across replays.
    """

    def __init__(
        self,
        namespace: Namespace,
        width: timedelta = WINDOW_WIDTH,
        slide: timedelta = WINDOW_SLIDE,
        tolerance: timedelta = HOUR,
    ):
        self.kpis = namespace.keyed_table("kpis", KPIS_SPEC)
        self._set_aside = namespace.table(
            "kpis_set_aside", TableSpec(USER_EVENT_SCHEMA)
        )
        self._counted = namespace.table("kpis_events", _COUNTED_EVENTS_SPEC)
        self._checkpoint = namespace.checkpoint("kpis")
        self._width = width
        self._slide = slide
        self._tolerance = tolerance

    def start(self, events_df: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start aggregating KPIs from a stream of user events."""
        abs_lag_micros = F.abs(micros_between("event_time", "created_at"))
        is_on_time = coalesce(abs_lag_micros <= to_micros(self._tolerance), lit(False))
        flagged_df = with_kpi_facts(with_event_time(events_df)).withColumns(
            {"on_time": is_on_time, "event_data": when(~is_on_time, col("event_data"))}
        )
        return start_stream(flagged_df, self._write, self._checkpoint, trigger)

    def set_aside(self) -> DataFrame:
        """Return the quarantined events, deduplicated by ``event_id``."""
        return self._set_aside.read().dropDuplicates(["event_id"])

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._set_aside.append(batch_df.filter("NOT on_time"), batch_id)
        on_time_df = batch_df.filter("on_time").select(*_COUNTED_EVENTS_SPEC.columns)
        new_events_df = self._counted.append_new(on_time_df, batch_id).read()
        with cached(
            compute_window_kpis(new_events_df, self._width, self._slide)
        ) as increments_df:
            combined_df = self.kpis.read_matching(
                increments_df.select("window_start")
            ).unionByName(increments_df)
            sums = [F.sum(name).alias(name) for name in _MEASURE_COLUMNS]
            self.kpis.upsert(combined_df.groupBy(*_WINDOW_COLUMNS).agg(*sums), batch_id)
