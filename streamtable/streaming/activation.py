"""Track user activation: purchases made shortly after sign-up."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from streamtable.functions.times import DAY, utc_date
from streamtable.operators.events import is_event_type, filter_valid_events
from streamtable.operators.joins import lookup_join
from streamtable.operators.sequences import count_following
from streamtable.session import materialize
from streamtable.sources.namespaces import Namespace
from streamtable.sources.tables import BatchId, TableSpec
from streamtable.streaming.runner import start_stream

_EVENTS_SPEC = TableSpec(
    {
        "event_id": "string",
        "user_id": "bigint",
        "is_signup": "boolean",
        "event_time": "timestamp",
        "event_date": "date",
    },
    key=("event_id",),
    partition_by=("event_date",),
)

_ACTIVATIONS_SPEC = TableSpec(
    {
        "signup_id": "string",
        "user_id": "bigint",
        "signup_at": "timestamp",
        "n_purchases": "bigint",
        "first_purchase_at": "timestamp",
        "signup_date": "date",
    },
    key=("signup_id",),
    partition_by=("signup_date",),
)

_USER_DAY_KEY = ["user_id", "event_date"]


class SignupActivation:
    """Counts each user's purchases from sign-up to ``activation_window`` later, inclusive.

    A stream-stream join would drop late data and produce every sign-up/purchase pair for highly
    active users. Instead, both streams are stored in a date-partitioned table, and each
    micro-batch recomputes counts only for the users and dates it can affect.
    """

    def __init__(self, namespace: Namespace, activation_window: timedelta = DAY):
        self._activations = namespace.keyed_table("activations", _ACTIVATIONS_SPEC)
        self._events = namespace.table("activations_events", _EVENTS_SPEC)
        self._checkpoint = namespace.checkpoint("activations")
        self._within = activation_window

    def start(
        self, signups: DataFrame, purchases: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Start a query over the sign-ups in one user event stream and the purchases in another."""
        events_df = signups.filter(is_event_type("signup")).unionByName(
            purchases.filter(is_event_type("purchase"))
        )
        valid_df = filter_valid_events(events_df, "user_id").withColumn(
            "is_signup", is_event_type("signup")
        )
        return start_stream(
            valid_df.select(*_EVENTS_SPEC.columns),
            self._write,
            self._checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the current activation metrics, one row per sign-up."""
        return self._activations.read().drop("signup_date")

    def _write(self, batch_df: DataFrame, batch: BatchId) -> None:
        new_events_df = self._events.append_new(batch_df, batch).read()
        if self._activations.holds(batch):
            return
        window_days = math.ceil(self._within / DAY)
        signup_keys = _expand_user_days(new_events_df, before=window_days, after=0)
        purchase_keys = _expand_user_days(
            new_events_df, before=window_days, after=window_days
        )
        events_df = self._events.read(self._events.partitions_of(purchase_keys))
        purchase_counts_df = count_following(
            anchors=lookup_join(
                events_df.filter("is_signup"), signup_keys, _USER_DAY_KEY, "left_semi"
            ),
            points=lookup_join(
                events_df.filter("NOT is_signup"),
                purchase_keys,
                _USER_DAY_KEY,
                "left_semi",
            ),
            key="user_id",
            row_id="event_id",
            time="event_time",
            reach=self._within,
        )
        activations_df = purchase_counts_df.select(
            col("event_id").alias("signup_id"),
            "user_id",
            col("event_time").alias("signup_at"),
            col("n_following").alias("n_purchases"),
            col("first_following_at").alias("first_purchase_at"),
            utc_date("event_time").alias("signup_date"),
        )
        self._activations.upsert(activations_df, batch)


def _expand_user_days(events_df: DataFrame, before: int, after: int) -> DataFrame:
    dates = array(
        *[date_add("event_date", offset) for offset in range(-before, after + 1)]
    )
    return materialize(
        events_df.select("user_id", explode(dates).alias("event_date")).distinct()
    )
