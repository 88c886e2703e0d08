"""An LSH forest: tries of MinHash signatures, each stored as a sorted list of labels.

Two texts with similarity s share a prefix of d values in one tree with probability s ** d.
After sorting, each trie node is a contiguous range of rows, so Spark's range sort builds all the
tries and a large node simply spans several partitions. Each text's prefix starts as its full label
and is shortened until pairs at the threshold reach the target recall. Where the trie is sparse,
shortening continues while the node stays small, which improves recall at little cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from streamtable.llm.frames import map_texts
from streamtable.llm.shingles import minhash_signatures, shingle_hashes
from streamtable.llm.words import mix_hash64

# A label is a root (a hash of the leading MinHash values) and a path (a few bits per later value).
_PATH_LEVELS, _BITS_PER_LEVEL = 3, 10
_SMALL_NODE_SIZE = 4


@dataclass(frozen=True)
class LSHForest:
    """A MinHash LSH forest for generating near-duplicate candidates.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_trees: int = 32
    recall: float = 0.9999

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.recall_at(1) < self.recall:
            raise ValueError(
                "the recall cannot be reached at this threshold; use more trees"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    @property
    def depth(self) -> int:
        """The label length: the first depth at which a full match misses the target recall."""
        depths = range(_PATH_LEVELS + 1, 17)
        return next(
            (depth for depth in depths if self.recall_at(depth) < self.recall),
            depths[-1],
        )

    def labels(self, text: Column | str) -> Column:
        """Return a text's ``root`` and ``path`` in each tree, or null if it has no words."""
        return map_texts(text, self._label, "array<struct<root: long, path: int>>")

    def nodes(self, labelled: DataFrame) -> DataFrame:
        """Assign each ``text_id`` to a ``node`` in each tree, dropping known singleton nodes."""
        entries = labelled.select("text_id", inline("labels")).orderBy(
            "root", "path", "text_id"
        )
        return entries.mapInArrow(self._shorten, "node long, text_id long")

    def _label(self, texts: list[str]) -> pa.ListArray:
        hashes, counts = shingle_hashes(texts, self.shingle_words)
        signatures = minhash_signatures(hashes, counts, self.depth * self.n_trees)
        signatures = signatures.reshape(self.depth, self.n_trees, len(texts)).mT
        roots = mix_hash64(np.arange(self.n_trees, dtype=np.uint64))
        paths = 0
        for level in signatures[:-_PATH_LEVELS]:
            roots = mix_hash64(roots + level)
        for level in signatures[-_PATH_LEVELS:]:
            paths = paths << _BITS_PER_LEVEL | mix_hash64(level) >> (
                64 - _BITS_PER_LEVEL
            )
        fields = [roots.ravel().view(np.int64), paths.ravel().astype(np.int32)]
        labels = pa.StructArray.from_arrays(fields, ["root", "path"])
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.n_trees
        return pa.ListArray.from_arrays(offsets, labels, mask=pa.array(counts == 0))

    def _shorten(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = batch["root"].to_numpy().view(np.uint64)
            # A leading sentinel bit distinguishes prefixes of different lengths.
            paths = (
                batch["path"].to_numpy().astype(np.uint64)
                | 1 << _PATH_LEVELS * _BITS_PER_LEVEL
            )
            nodes, sizes = _group_by_node(roots, paths)
            for depth in range(self.depth, self.depth - _PATH_LEVELS, -1):
                paths >>= _BITS_PER_LEVEL
                parents, parent_sizes = _group_by_node(roots, paths)
                use_parent = (self.recall_at(depth) < self.recall) | (
                    parent_sizes <= _SMALL_NODE_SIZE
                )
                nodes[use_parent], sizes[use_parent] = (
                    parents[use_parent],
                    parent_sizes[use_parent],
                )
            members = pa.record_batch(
                {"node": nodes.view(np.int64), "text_id": batch["text_id"]}
            )
            yield members.filter(sizes > 1)


def _group_by_node(
    roots: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's node id and node size.

    The first and last nodes may continue in another batch, so they are treated as large.
    """
    nodes = roots + mix_hash64(paths)
    group_ids = np.cumsum(np.append(False, nodes[1:] != nodes[:-1]))
    sizes = np.bincount(group_ids)
    sizes[[0, -1]] += _SMALL_NODE_SIZE
    return nodes, sizes[group_ids]
