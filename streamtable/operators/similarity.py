"""Exact edit-distance self-join that avoids a full cross join within large groups.

If a text is split into three segments, two edits leave at least one segment unchanged and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore serve as blocking
keys. For hot keys, where comparison would be quadratic, texts are joined on their deletion variants:
the remainders after deleting up to two characters (Bocek, Hunt and Stiller, "Fast Similarity Search
in Large Dictionaries", 2007). This costs more per text, but yields only close candidates. Hot keys
whose texts are too long for this fall back to pairwise comparison, tiled across many tasks.
Small groups skip these steps: their texts share one join key and are compared pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamtable.operators.joins import lookup_join
from streamtable.operators.records import union_by_name
from streamtable.session import materialize

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1

# Texts that vary over n characters have about n * n / 2 deletion variants each. Beyond this n, a hot
# key needs quadratically more texts before variants are cheaper than pairwise comparison.
_TYPICAL_LENGTH = 24

# Side length of a tile, as a multiple of the hot key threshold.
_GROUPS_PER_TILE = 4

# Positions where a text may contain a segment of a match that is 0 to 2 characters shorter. The
# shift is bounded by the number of edits possible before and after the segment.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]

# Segment matching shuffles each text this many times. For scopes up to this size, pairwise
# comparison is cheaper.
_SMALL_SCOPE_SIZE = len(_PROBES) + _SEGMENTS


def find_similar_pairs(df: DataFrame, hot_key_threshold: int = 128) -> DataFrame:
    """Return all pairs of rows in the same ``scope`` whose ``text`` is one or two edits apart.

    ``df`` must have one row per scope and text. The result contains both rows as structs ``a`` and
    ``b``, ordered by text, and their edit ``distance``. A segment shared by more than
    ``hot_key_threshold`` texts is a hot key; the threshold affects performance only.
    """
    candidates = _drop_singleton_scopes(df)
    small_scopes = _scope_keys(candidates.filter("_is_few").select(*df.columns))
    texts = candidates.filter(~col("_is_few")).select(*df.columns)
    probes = _segment_keys(texts)
    key_counts = (
        probes.filter("is_own").groupBy("key").agg(count("*").alias("n_owners"))
    )
    hot_keys = materialize(key_counts.filter(col("n_owners") > hot_key_threshold))
    if hot_keys.isEmpty():
        keyed = union_by_name([probes, small_scopes])
        return _close_pairs(keyed, keyed.filter("is_own"), texts.columns).distinct()
    variant_match_keys = _select_remainder_match_keys(
        probes, hot_keys, hot_key_threshold
    )
    pairwise_probes = union_by_name(
        [
            lookup_join(
                lookup_join(probes, variant_match_keys, ["key"], "left_anti"),
                hot_keys,
                ["key"],
            ),
            small_scopes,
        ]
    )
    hot_texts = (
        lookup_join(probes, variant_match_keys, ["key"], "inner")
        .groupBy(*texts.columns)
        .agg(F.min("head").alias("head"), F.min("tail").alias("tail"))
    )
    variants = _remainder_keys(hot_texts, texts.columns)
    # Materialize separately: planned with the much larger join below, this join gets too few tasks.
    segment_pairs = materialize(
        _close_pairs(
            *_tile_join_keys(pairwise_probes, _GROUPS_PER_TILE * hot_key_threshold),
            texts.columns,
        )
    )
    return segment_pairs.unionByName(
        _close_pairs(variants, variants, texts.columns)
    ).distinct()


def _drop_singleton_scopes(df: DataFrame) -> DataFrame:
    """Drop single-row scopes and flag rows in small scopes with ``_is_few``.

    Scopes are counted by hash to reduce shuffle size. A collision can only inflate a count, so no
    pairs are lost.
    """
    hashed = df.withColumn("_hash", xxhash64("scope"))
    scope_sizes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    scope_flags = materialize(
        scope_sizes.select(
            "_hash", (col("count") <= _SMALL_SCOPE_SIZE).alias("_is_few")
        )
    )
    return materialize(
        lookup_join(hashed, scope_flags, ["_hash"], "inner").drop("_hash")
    )


def _scope_keys(texts: DataFrame) -> DataFrame:
    """Assign the same join key to all texts in a scope, so that every pair is compared."""
    return texts.withColumns({"key": xxhash64("scope"), "is_own": lit(True)})


def _segment_keys(texts: DataFrame) -> DataFrame:
    """Generate join keys for each text's own segments and substrings that may match another's."""
    probes = array(*[struct(*map(lit, probe)) for probe in _PROBES])
    exploded = texts.select("*", inline(probes).alias("shorter", "segment", "shift"))
    length = F.length("text") - col("shorter")
    segment = col("segment")
    start = floor(segment * length / _SEGMENTS).cast("int")
    end = floor((segment + 1) * length / _SEGMENTS).cast("int")
    substring = F.substring("text", start + col("shift") + 1, end - start)
    return exploded.select(
        *texts.columns,
        xxhash64("scope", length, segment, substring).alias("key"),
        ((col("shorter") == 0) & (col("shift") == 0)).alias("is_own"),
    )


def _tile_join_keys(probes: DataFrame, tile_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the probe and index sides, salted to split each key's comparisons into square tiles."""
    n_salts = coalesce(ceil(col("n_owners") / max(tile_size, 1)), lit(1))
    hash_salt = pmod(xxhash64("text"), n_salts)
    replica_salt = col("strip")
    replicated = probes.withColumn("strip", explode(sequence(lit(0), n_salts - 1)))
    return (
        replicated.withColumn("key", xxhash64("key", hash_salt, replica_salt)),
        replicated.filter("is_own").withColumn(
            "key", xxhash64("key", replica_salt, hash_salt)
        ),
    )


def _select_remainder_match_keys(
    probes: DataFrame, hot_keys: DataFrame, hot_key_threshold: int
) -> DataFrame:
    """Select the hot keys to match by deletion variants.

    ``head`` and ``tail`` are the lengths of the common prefix and suffix of each key's texts.
    """

    def common_prefix_length(texts: Column) -> Column:
        # A prefix shared by the min and max texts is shared by every text that sorts between them.
        min_text, max_text = F.min(texts), F.max(texts)
        lengths = sequence(lit(0), F.length(min_text))
        return array_max(
            F.filter(lengths, lambda n: F.left(min_text, n) == F.left(max_text, n))
        )

    prefix_length = common_prefix_length(col("text"))
    suffix_length = least(
        common_prefix_length(reverse("text")), F.min(F.length("text")) - prefix_length
    )
    length_ratio = (col("longest") - col("head") - col("tail")) / _TYPICAL_LENGTH
    return materialize(
        lookup_join(probes, hot_keys, ["key"], "inner")
        .groupBy("key", "n_owners")
        .agg(
            prefix_length.alias("head"),
            suffix_length.alias("tail"),
            F.max(F.length("text")).alias("longest"),
        )
        .filter(col("n_owners") > hot_key_threshold * length_ratio**2)
        .select("key", "head", "tail")
    )


def _remainder_keys(texts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Generate join keys by deleting up to two characters between the common prefix and suffix."""

    def delete_char(text_col: str, position_col: str) -> Column:
        # The last position in the range is a sentinel for no deletion.
        n_deleted = (col(position_col) <= F.length(text_col) - col("tail")).cast("int")
        return overlay(text_col, lit(""), position_col, n_deleted)

    def explode_positions(text_col: str, start: Column) -> Column:
        return explode(sequence(start, F.length(text_col) - col("tail") + 1))

    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.repartition(n_partitions, "scope", "text")
        .withColumn("first", explode_positions("text", col("head") + 1))
        .withColumn("shortened", delete_char("text", "first"))
        .withColumn("second", explode_positions("shortened", col("first")))
        .select(
            *columns, xxhash64("scope", delete_char("shortened", "second")).alias("key")
        )
        .distinct()
    )


def _close_pairs(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join candidates and filter by edit distance. Hashed keys can collide, so join on scope too."""
    left_text = col("one.text")
    right_text = col("other.text")
    length_diff = F.length(left_text) - F.length(right_text)
    left_sorts_last = (length_diff > 0) | (
        (length_diff == 0) & (left_text > right_text)
    )
    structs = [
        struct(*[f"{side}.{name}" for name in columns]) for side in ("one", "other")
    ]
    # Force a sort-merge join: Spark's size estimates ignore the many keys per text and would allow
    # a huge broadcast.
    return (
        left.alias("one")
        .join(right.hint("merge").alias("other"), ["key", "scope"])
        .filter(left_sorts_last)
        .select(
            when(left_text < right_text, structs[0]).otherwise(structs[1]).alias("a"),
            when(left_text < right_text, structs[1]).otherwise(structs[0]).alias("b"),
            levenshtein(left_text, right_text, MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") > 0)
    )
