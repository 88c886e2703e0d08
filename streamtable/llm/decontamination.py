"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The benchmark and corpus are normalized the same way: A to Z are lowercased, and non-alphanumeric
ASCII characters separate words. Spark splits the questions and answers into sliding windows of
words (n-grams), which are compiled into one automaton. Each text is scanned once, without a
shuffle, and matches are mapped back to offsets in the original text.

The automaton is broadcast, so its size is estimated first. A benchmark over the size limit is
sharded across several automata that scan sequentially and produce the same result.
"""

import math
import string
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from streamtable.llm.frames import (
    text_digest,
    empty_if_null,
    with_struct_fields,
    with_lookup,
)
from streamtable.session import materialize_as_parquet

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The equivalent normalization for UTF-8 bytes, mapping each separator to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_BYTES_PER_ENTRY = 8

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"
)
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    item_id_column: str = "item_id",
    window_words: int = 10,
    text_column: str = "text",
    id_column: str = "doc_id",
    max_automaton_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` to each document.

    A window is ``window_words`` consecutive words from one of ``item_columns``; a shorter field
    with at least one word forms a single window. ``n_hit`` counts the document words covered by a
    matching window. ``item_ids`` lists the matching items as sorted strings; items with a null ID
    still match but are not listed. ``hit_spans`` holds the ``start`` and ``end`` code point offsets
    of each run of matched words.

    Null texts have no words, duplicate items count once, and an empty benchmark matches nothing.
    All rows are preserved, including duplicates, and existing columns with the output names are
    replaced. Each automaton holds up to roughly ``max_automaton_bytes`` of windows and uses about
    50 times that much memory.
    """
    windows = materialize_as_parquet(
        _build_benchmark_windows(benchmark, item_columns, item_id_column, window_words),
        "windows",
    )
    entry_bytes = octet_length(concat_ws("", "window", "item_id")) + _BYTES_PER_ENTRY
    n_shards = math.ceil(
        (windows.agg(F.sum(entry_bytes)).first()[0] or 1) / max_automaton_bytes
    )
    window_shard = pmod(xxhash64("window", "item_id"), lit(n_shards))

    def scan_with_shard(
        df: DataFrame, shard: int, previous_hits: DataFrame | None
    ) -> DataFrame:
        scan_udf = _build_scanner(windows.filter(window_shard == shard))
        text = empty_if_null(text_column).cast("binary")
        if previous_hits is None:
            null_findings = lit(None).cast("array<string>"), lit(None).cast(
                _SPANS_SCHEMA
            )
            return with_struct_fields(df, scan_udf(text, *null_findings))
        findings = scan_udf(text, "item_ids", "hit_spans")
        return with_lookup(
            df,
            {"digest": text_digest(text_column)},
            previous_hits,
            findings,
            [id_column],
        )

    hits = None
    for shard in range(1, n_shards):
        matched_df = scan_with_shard(
            docs.select(id_column, text_column), shard, hits
        ).filter(col("n_hit") > 0)
        matched_df = matched_df.select(
            text_digest(text_column).alias("digest"), "item_ids", "hit_spans"
        )
        hits = materialize_as_parquet(matched_df.distinct(), "hits")
    return scan_with_shard(docs, 0, hits)


def _build_benchmark_windows(
    benchmark: DataFrame, columns: Sequence[str], id_column: str, window_words: int
) -> DataFrame:
    """Return the benchmark's distinct (``window``, ``item_id``) pairs."""
    item_texts = benchmark.select(
        col(id_column).cast("string").alias("item_id"),
        explode(array(*columns)).alias("text"),
    )
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = item_texts.select(
        "item_id", regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    non_empty_df = tokenized_df.filter(size("words") > 0)
    return non_empty_df.select(explode(windows).alias("window"), "item_id").distinct()


def _build_scanner(windows: DataFrame) -> Callable[..., Column]:
    """Build a UDF that scans a text for ``windows`` and merges in its previous findings."""
    entries = windows.groupBy("window").agg(collect_list("item_id")).toArrow()
    automaton = ahocorasick.Automaton()
    for window, item_ids in zip(*entries.to_pydict().values()):
        key = _to_automaton_key(window.encode().split())
        automaton.add_word(key, (window.count(" ") + 1, tuple(item_ids)))
    automaton.make_automaton()
    broadcast_automaton = windows.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_texts(
        texts: pa.Array, item_ids: pa.Array, hit_spans: pa.Array
    ) -> pa.Array:
        rows = zip(texts, item_ids.to_pylist(), hit_spans.to_pylist())
        findings = [
            _scan_text(broadcast_automaton.value, text.as_py(), ids or (), spans or ())
            for text, ids, spans in rows
        ]
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    # Prevent Spark from evaluating the UDF twice when a filter and the output both use its result.
    return scan_texts.asNondeterministic()


def _to_automaton_key(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, using one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_text(
    automaton: ahocorasick.Automaton,
    text: bytes,
    item_ids: Sequence[str],
    previous_spans: Sequence[dict],
) -> tuple:
    normalized_text = text.translate(_BYTE_NORMALIZATION_TABLE)
    words = normalized_text.split()
    matches = list(automaton.iter(_to_automaton_key(words))) if len(automaton) else []
    if not matches and not previous_spans:
        return len(words), 0, [], []
    word_starts, word_ends = _word_offsets(normalized_text)
    trailing_space_offsets = np.cumsum([len(word) + 1 for word in words])
    match_stops = trailing_space_offsets.searchsorted([end for end, _ in matches]) + 1
    hit_mask = np.zeros(len(words), bool)
    for stop, (_, (n_words, _)) in zip(match_stops.tolist(), matches):
        hit_mask[stop - n_words : stop] = True
    for span in previous_spans:
        hit_mask[slice(*word_starts.searchsorted([span["start"], span["end"]]))] = True
    start, stop = _find_runs(hit_mask)
    item_ids = sorted(set(item_ids).union(*{ids for _, (_, ids) in matches}))
    return (
        len(words),
        hit_mask.sum(),
        item_ids,
        list(zip(word_starts[start], word_ends[stop - 1])),
    )


def _word_offsets(normalized_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points.

    Normalization preserves byte positions, so the offsets also apply to the original text.
    """
    byte_values = np.frombuffer(normalized_text, np.uint8)
    code_point_offsets = np.append(0, np.cumsum(byte_values & 0xC0 != 0x80))
    starts, ends = _find_runs(byte_values != ord(" "))
    return code_point_offsets[starts], code_point_offsets[ends]


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
