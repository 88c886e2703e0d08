"""User segmentation by event type distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnotnull, lit

from streamtable.operators.events import is_event_type, deduplicate_events
from streamtable.session import materialize

MIX_TYPES = ("view", "search", "click", "cart", "purchase", "error")

_USERS_PER_TASK = 250_000
_MIN_TASKS = 8


def segment_users(
    raw_events: DataFrame,
    n_segments: int = 4,
    min_events: int = 10,
    event_types: Sequence[str] = MIX_TYPES,
    seeds: Sequence[int] = (1, 2),
) -> DataFrame:
    """Cluster users with at least ``min_events`` by their proportions of ``event_types``.

    Fits K-means once per seed and selects the model with the lowest training cost. Initialization
    depends on partitioning and row order, so users are first partitioned and sorted
    deterministically.
    """
    events = deduplicate_events(
        raw_events.filter(isnotnull("user_id")), "user_id", "event_type"
    )
    proportions = [count_if(is_event_type(name)) / count("*") for name in event_types]
    users = materialize(
        events.groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            array_to_vector(array(*proportions)).alias("mix"),
        )
        .filter(col("n_events") >= min_events)
    )
    n_users, features_vary = users.agg(count("*"), F.min("mix") != F.max("mix")).first()
    if not features_vary:
        return users.select("user_id", "n_events", lit(0).alias("segment"))

    n_tasks = max(_MIN_TASKS, n_users // _USERS_PER_TASK)
    train_df = materialize(
        users.repartition(n_tasks, "user_id").sortWithinPartitions("user_id")
    )
    kmeans = KMeans(
        k=n_segments, featuresCol="mix", predictionCol="segment", maxIter=100, tol=1e-3
    )
    models = [kmeans.setSeed(seed).fit(train_df) for seed in seeds]
    # Round the cost so that floating-point summation order does not affect model selection.
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / n_users, 9)
    )
    return best_model.transform(users).select("user_id", "n_events", "segment")
