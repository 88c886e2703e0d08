"""Streaming sources that fetch their rows per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Feed:
    """A lightweight notification stream, ``notices``, and a function to ``fetch`` each batch's rows.

    Spark checkpoints only the notification stream, so the rows can safely move between files.
    """

    notices: DataFrame
    fetch: Callable[[DataFrame], DataFrame]

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "Feed":
        """Apply a row-wise transformation to each micro-batch, like ``DataFrame.transform``."""
        return Feed(
            self.notices,
            lambda notifications_df: func(self.fetch(notifications_df), *args),
        )


Source = DataFrame | Feed
