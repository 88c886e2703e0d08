"""Filter web captures against URL allowlists and blocklists as of each fetch time.

Dated entries become validity intervals, which never overlap for a given list and rule. The as-of
join then runs as a binned equi-join: an interval's length class sets its time bin width, so it
spans at most two bins, and each bin holds a bounded number of intervals. A capture probes one bin
per length class of each rule matching its URL. Captures are never sorted, and neither a hot host
nor a rule with a long history is ever shuffled into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    unix_micros,
)

from streamtable.llm.frames import with_lookup
from streamtable.operators.joins import lookup_join
from streamtable.operators.ordered import OrderedGroups, min_after
from streamtable.session import materialize_as_parquet

# In ascending order of precedence for entries with the same rule and timestamp.
ACTIONS = ("allow", "block", "remove")

_SCHEME_AND_USERINFO = r"(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
_URL = rf"^\s*{_SCHEME_AND_USERINFO}(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
# Each length class is 16 times as wide as the previous one.
_BITS_PER_CLASS = 4
_MAX_TIMESTAMP = 2**59


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to``.

    An entry has a ``list_name``, a ``pattern`` (a host with an optional path), an ``action`` from
    ``ACTIONS`` and a ``dated_at`` timestamp. It is valid from then until the list's next entry for
    the same rule (exclusive), or indefinitely, with a null ``valid_to``. Entries without a host, a
    timestamp or a known action are dropped, as are duplicates. A null ``list_name`` is treated as
    its own list.
    """
    host = _extract_host(col("pattern"))
    path = _extract_path_segments(col("pattern"))
    normalized = entries.filter((host != "") & col("action").isin(*ACTIONS)).select(
        "list_name",
        concat_ws("/", host, path).alias("rule"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action"))
        .cast("int")
        .alias("precedence"),
    )
    changes = (
        normalized.filter(isnotnull("valid_from"))
        .groupBy("list_name", "rule", "valid_from")
        .agg(element_at(lit(list(ACTIONS)), F.max("precedence")).alias("action"))
    )
    histories = OrderedGroups.of(
        materialize_as_parquet(changes, "entries"),
        ["list_name", "rule"],
        ["valid_from"],
    )
    return (
        histories.scan(valid_to=min_after(col("valid_from")))
        .rows.filter(col("action") != "remove")
        .select("list_name", "rule", "action", "valid_from", "valid_to")
    )


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
    id_column: str = "page_id",
) -> DataFrame:
    """Add ``blocked``, and the ``list_name``, ``rule`` and ``valid_from`` of the deciding entry.

    A rule matches its host and subdomains, and matches paths by whole-segment prefix. Scheme,
    userinfo, port, query, fragment and host case are ignored. Among entries active at fetch time,
    precedence goes to the longest host, then the longest path, then block over allow, then the
    first list by name. A capture with no matching entry, no host or no timestamp is not blocked.
    All rows are preserved, including duplicates. Existing output columns are overwritten.
    """
    intervals = materialize_as_parquet(build_validity_intervals(entries), "intervals")
    join_keys = {
        "url": col(url_column),
        "at": unix_micros(col(time_column).cast("timestamp")),
    }
    fetches = captures.select(*[value.alias(name) for name, value in join_keys.items()])
    active_matches = _join_active_entries(
        _with_candidate_rules(fetches, intervals), intervals
    )
    precedence = struct(
        -length(substring_index("rule", "/", 1)),
        -length("rule"),
        (col("action") == "allow").alias("allowed"),
        "list_name",
        "rule",
        "valid_from",
    )
    best_matches = active_matches.groupBy("url", "at").agg(
        F.min(precedence).alias("entry")
    )
    fields = struct(
        coalesce(~col("entry.allowed"), lit(False)).alias("blocked"),
        "entry.list_name",
        "entry.rule",
        "entry.valid_from",
    )
    return with_lookup(
        captures,
        join_keys,
        materialize_as_parquet(best_matches, "verdicts"),
        fields,
        spread_by=[id_column],
    )


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL, 1)), lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL, 2), "/"), "")


def _with_candidate_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each URL into every ``rule`` that could match it, up to the maximum listed depth."""
    max_depth = intervals.agg(
        F.max(size(split(substring_index("rule", "/", 1), r"\."))).alias("labels"),
        F.max(size(split("rule", "/")) - 1).alias("segments"),
    ).first()
    n_labels = least(size("labels"), lit(max_depth.labels or 1))
    n_segments = least(size("segments"), lit(max_depth.segments or 0))
    host_suffix = array_join(F.slice("labels", -col("n_labels"), col("n_labels")), ".")
    rule = concat_ws("/", host_suffix, F.slice("segments", 1, col("n_segments")))
    url = col("url")
    return (
        fetches.dropna()
        .withColumns(
            {
                "labels": split(_extract_host(url), r"\."),
                "segments": _extract_path_segments(url),
            }
        )
        .withColumn("n_labels", explode(sequence(lit(1), n_labels)))
        .withColumn("n_segments", explode(sequence(lit(0), n_segments)))
        .select("url", "at", rule.alias("rule"))
    )


def _join_active_entries(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the intervals of its ``rule`` that contain the timestamp ``at``."""

    def to_bin(micros: Column) -> Column:
        return call_function("shiftright", micros, col("cell_bits"))

    start, end = col("start"), col("end")
    bin_bits = ceil(log2(end - start) / _BITS_PER_CLASS).cast("int") * _BITS_PER_CLASS
    sized_intervals = (
        intervals.withColumn("start", unix_micros("valid_from"))
        .withColumn("end", coalesce(unix_micros("valid_to"), lit(_MAX_TIMESTAMP)))
        .withColumn("cell_bits", bin_bits)
    )
    bin_spec = struct("list_name", "cell_bits")
    bin_specs_by_rule = sized_intervals.groupBy("rule").agg(
        collect_set(bin_spec).alias("on")
    )
    join_keys = ["rule", "list_name", "cell_bits", "cell"]
    bins = (
        sized_intervals.withColumn(
            "cell", explode(sequence(to_bin(start), to_bin(end - 1)))
        )
        .groupBy(*join_keys)
        .agg(collect_list(struct("start", "end", "action", "valid_from")).alias("held"))
    )
    matched_probes = lookup_join(probes, bin_specs_by_rule, ["rule"], "inner").select(
        "url", "at", "rule", inline("on")
    )
    candidates = lookup_join(
        matched_probes.withColumn("cell", to_bin(col("at"))), bins, join_keys, "inner"
    )
    active_intervals = F.filter(
        "held", lambda x: (x["start"] <= col("at")) & (col("at") < x["end"])
    )
    return candidates.select("url", "at", "rule", "list_name", inline(active_intervals))
