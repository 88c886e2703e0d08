"""Byte-level BPE encoding and decoding, with a hierarchical bitmap as the merge priority queue.

Pre-tokens are deduplicated across many texts, and their bytes form one linked list. Each mergeable
adjacent pair is queued in the bucket for its rank. A two-level bitmap tracks the non-empty buckets,
so two find-first-set operations give the next rank. A merge updates only its neighbours: stale
entries stay in their buckets and are skipped when popped (lazy deletion). Running time is therefore
near linear, even for a multi-megabyte pre-token.

Neither encoding nor decoding requires a shuffle. Tasks share only the vocabulary, whose size is
determined by the rank file.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from streamtable.llm.frames import bounded_slices, map_chunks, with_struct_fields

# The pre-tokenizer that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each active rank adds fixed overhead per queue pass, so distinct pre-tokens are pooled across text
# chunks. A pass processes about _PASS_BYTES of them, or a single longer pre-token.
_CHUNKS_PER_POOL = 32
_PASS_BYTES = 2 * 1024**2
_RANKS_PER_LEAF = 256
_NO_RANK = np.iinfo(np.int32).max
_NO_IDS = pa.array([], pa.list_(pa.int32()))


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line.

        ``directory`` defaults to ``$TOKENIZER_DIR``.
        """
        fields = (
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def tokens(self) -> pa.BinaryArray:
        """Return the tokens indexed by ID, with nulls for unused IDs and a trailing sentinel."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, replacing any existing column of that name.

    There are no special tokens. Pairs of equal rank merge left to right. Null or empty text yields
    no tokens. All rows are preserved, including duplicates and rows with nulls in other columns.
    """
    token_ids = map_chunks(text_column, Encoder(vocabulary).encode, "array<int>")
    return docs.withColumn("token_ids", token_ids)


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, replacing any column of that name.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown ID,
    decodes to null.
    """
    tokens = vocabulary.tokens()

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _decode_token_ids(id_lists, tokens) for id_lists in _iter_slices(batch)
            )

    return encoded_df.withColumn(
        "decoded", decode_batches(col(ids_column).cast("array<int>"))
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two.

    If ``packed`` is set, IDs are stored as little-endian uint32 bytes, as in training files.
    """
    encoder = Encoder(vocabulary)

    def encode_and_decode(chunks: Iterator[list[str]]) -> Iterator[pa.StructArray]:
        for ids in encoder.encode(chunks):
            field_arrays = [
                _pack_token_ids(ids) if packed else ids,
                _decode_token_ids(ids, encoder.tokens),
            ]
            yield pa.StructArray.from_arrays(field_arrays, ["token_ids", "decoded"])

    return_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return with_struct_fields(
        docs, map_chunks(text_column, encode_and_decode, return_type)
    )


def _iter_slices(list_array: pa.ListArray) -> Iterator[pa.ListArray]:
    return bounded_slices(
        list_array, 4 * list_array.value_lengths().fill_null(0).to_numpy()
    )


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    token_bytes = tokens.take(np.minimum(ids, len(tokens) - 1))
    token_lists = pa.ListArray.from_arrays(
        _compute_offsets(id_lists), token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, pa.scalar(b""))


def _pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    ids_per_row = np.split(
        id_lists.flatten().to_numpy().astype("<u4"), _compute_offsets(id_lists)[1:-1]
    )
    return pa.array([ids.tobytes() for ids in ids_per_row], pa.binary())


def _compute_offsets(list_array: pa.ListArray) -> np.ndarray:
    return np.cumsum(
        [0, *list_array.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
    )


class RankQueue:
    """Bucket priority queue of positions, keyed by rank and indexed by a two-level bitmap."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves = [0] * (n_ranks // _RANKS_PER_LEAF + 1)
        self._root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping those with ``_NO_RANK``."""
        (indices,) = (ranks != _NO_RANK).nonzero()
        if not len(indices):
            return
        indices = indices[ranks[indices].argsort()]
        ranks = ranks[indices]
        positions = positions[indices]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for start, end in pairwise([*starts, len(ranks)]):
            rank = ranks.item(start)
            self._buckets.setdefault(rank, []).append(positions[start:end])
            leaf, bit = divmod(rank, _RANKS_PER_LEAF)
            self._leaves[leaf] |= 1 << bit
            self._root |= 1 << leaf

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its sorted positions until the queue is empty.

        It is safe to push during iteration.
        """
        while self._root:
            leaf = _lowest_set_bit(self._root)
            rank = leaf * _RANKS_PER_LEAF + _lowest_set_bit(self._leaves[leaf])
            self._leaves[leaf] &= self._leaves[leaf] - 1
            if not self._leaves[leaf]:
                self._root &= self._root - 1
            yield rank, np.sort(np.concatenate(self._buckets.pop(rank)))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class Encoder:
    """Vectorized BPE encoder for text chunks that merges a whole rank bucket at a time."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        pairs = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array([*pairs, (2**63 - 1, _NO_RANK)]).T.copy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pair_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)
        self._pattern = regex.compile(vocabulary.pattern)
        self.tokens = vocabulary.tokens()

    def encode(self, chunks: Iterable[list[str]]) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text, in input order and in slices of bounded size."""
        pretokenized_chunks = map(self._split, chunks)
        while pool := list(islice(pretokenized_chunks, _CHUNKS_PER_POOL)):
            pool = pa.concat_arrays(pool)
            pretokens = pool.values.dictionary_encode()
            pool = pa.ListArray.from_arrays(pool.offsets, pretokens.indices)
            # The pooled text is no longer needed, so release its memory for the merge queue.
            pa.default_memory_pool().release_unused()
            sizes = pc.binary_length(pretokens.dictionary).to_numpy()
            batches = bounded_slices(
                pretokens.dictionary, sizes, _PASS_BYTES, least_bytes=1
            )
            ids = pa.concat_arrays(
                [self._encode_pieces(batch) for batch in batches] or [_NO_IDS]
            )
            for index_lists in _iter_slices(pool):
                id_lists = ids.take(index_lists.flatten())
                yield pa.ListArray.from_arrays(
                    id_lists.offsets.take(_compute_offsets(index_lists)),
                    id_lists.values,
                )

    def _split(self, texts: list[str]) -> pa.ListArray:
        pretokens = [self._pattern.findall(text, concurrent=False) for text in texts]
        return pa.array(pretokens, pa.list_(pa.binary()))

    def _encode_pieces(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        # Pre-tokens already in the vocabulary need no merges, so use a one-byte placeholder.
        known_ids = pc.index_in(pretokens, self.tokens)
        pretokens = pc.if_else(known_ids.is_valid(), b"?", pretokens)
        boundaries = np.append(0, np.cumsum(pc.binary_length(pretokens).to_numpy() + 1))
        (delimited,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pretokens)], pretokens), b"|"
        )
        byte_values = np.frombuffer(b"|" + delimited.as_py() + b"|", np.uint8)
        ids = self._byte_ids[byte_values]
        pair_ranks = self._byte_pair_ranks[byte_values[:-1], byte_values[1:]]
        ids[boundaries] = pair_ranks[boundaries[:-1]] = pair_ranks[
            boundaries[1:] - 1
        ] = _NO_RANK
        ids[boundaries[np.flatnonzero(known_ids.is_valid())] + 1] = (
            known_ids.drop_null().to_numpy()
        )
        self._merge(ids, pair_ranks)
        token_positions = np.flatnonzero(ids != _NO_RANK)
        return pa.ListArray.from_arrays(
            token_positions.searchsorted(boundaries).astype(np.int32),
            ids[token_positions],
        )

    def _rank_of(
        self, left_ids: np.ndarray | int, right_ids: np.ndarray | int
    ) -> np.ndarray:
        pair_keys = np.int64(left_ids) << 32 | right_ids
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_RANK
        ).astype(np.int32)

    def _merge(self, ids: np.ndarray, pair_ranks: np.ndarray) -> None:
        """Apply BPE merges in place.

        Each token's ID is stored at its first byte, and its other bytes are set to ``_NO_RANK``.
        ``pair_ranks`` holds the rank of the pair that starts at each position.
        """
        queue = RankQueue(len(self.tokens))
        queue.push(pair_ranks, np.arange(len(ids), dtype=np.int32))
        prev_pos, next_pos = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (-1, 1)
        )
        for rank, bucket in queue.drain():
            bucket = bucket[pair_ranks[bucket] == rank]
            if not len(bucket):
                continue
            positions = _drop_overlapping_pairs(bucket, next_pos)
            left = prev_pos[positions]
            right = next_pos[next_pos[positions]]
            left_ids = ids[left]
            adjacent = np.flatnonzero(right[:-1] == positions[1:])
            left[adjacent + 1], left_ids[adjacent + 1] = positions[adjacent], rank
            new_pair_starts = np.array([positions, left])
            new_pair_ranks = np.array(
                [self._rank_of(rank, ids[right]), self._rank_of(left_ids, rank)]
            )
            if new_pair_ranks.min() < rank:
                # A merge never creates a lower-ranked pair in a trained vocabulary, but it can in
                # an edited one. That pair must then merge before the rest of this bucket.
                prefix = slice((new_pair_ranks < rank).any(axis=0).argmax() + 1)
                positions = positions[prefix]
                right = right[prefix]
                new_pair_starts = new_pair_starts[:, prefix]
                new_pair_ranks = new_pair_ranks[:, prefix]
                queue.push(pair_ranks[bucket], bucket)
            removed_positions = next_pos[positions]
            ids[removed_positions] = pair_ranks[removed_positions] = _NO_RANK
            ids[positions], next_pos[positions], prev_pos[right] = (
                rank,
                right,
                positions,
            )
            pair_ranks[new_pair_starts[0]], pair_ranks[new_pair_starts[1]] = (
                new_pair_ranks
            )
            queue.push(new_pair_ranks.ravel(), new_pair_starts.ravel())


def _drop_overlapping_pairs(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keep every other pair from the left in each run of overlapping pairs, as in ``aaaa``."""
    overlaps = after[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]
