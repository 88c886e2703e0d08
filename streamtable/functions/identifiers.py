"""Deterministic identifiers and random values that are stable across task retries and reruns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    to_json,
    xxhash64,
)


def stable_uuid(entity_type: str, *key_cols: Column) -> Column:
    """Return a name-based (version 3) UUID derived from ``entity_type`` and ``key_cols``."""
    name = to_json(array(lit(entity_type), *[col.cast("string") for col in key_cols]))
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


class RandomColumnGenerator:
    """Generates uniform random values per row. Different labels give independent values."""

    def __init__(self, seed: int, row_id: Column):
        self._seed = seed
        self._row_id = row_id

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        row_hash = xxhash64(lit(f"{self._seed}:{label}"), self._row_id)
        return pmod(row_hash, lit(high - low + 1)) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return get(
            lit(list(options)), self.integer(label, 0, len(options) - 1).cast("int")
        )
