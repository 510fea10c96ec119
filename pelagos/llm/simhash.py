"""SimHash near-duplicates by self-joins of binary tries.

Fingerprints within a few bits of each other still agree on most of their
bits. They are cut into blocks, of which two fingerprints that link must share
at least two, so every choice of two blocks makes tries of the fingerprints
that agree on them. In a trie, pairs of nodes are followed down together; a
pair is dropped when its paths differ in more bits than allowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pelagos.llm.components import connected_components, local_roots
from pelagos.llm.tables import arrow_columns, saved

BITS = 64
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 16
#: Node pairs that one step of a trie traversal follows at a time.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's word
    shingles (ASCII letters in lower case, repeats included). A text of fewer
    words is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [i - 1 for i in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hash_of = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((hash_of(joined[s:e], seed) for s, e in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """Replaces ``text`` by ``fingerprint``, its 64 bits as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in batch.column(text)), np.uint64, batch.num_rows)
            yield arrow_columns(batch.drop_columns([text]), {"fingerprint": pa.array(found.view(np.int64))})

    fields = [f for f in docs.schema.fields if f.name not in (text, "fingerprint")]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField("fingerprint", T.LongType())]))


def trie_pairs(keys: np.ndarray, depth: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of sorted, distinct 64-bit keys that agree on
    their first ``depth`` bits and differ in at most ``distance`` others.

    A trie node is a range of the sorted keys. Each step takes pairs of nodes
    one bit down: equal turns cost nothing, unequal ones one of the allowed
    differences. Nodes of one key each are compared outright.
    """
    if len(keys) < 2:
        return
    top = keys >> np.uint64(BITS - depth)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    many = ends - starts > 1
    waiting = [(depth, np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)]))]
    while waiting:
        level, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            waiting += [(level, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a, b = nodes[0][single], nodes[2][single]
        near = (a < b) & (np.bitwise_count(keys[a] ^ keys[b]) <= distance)
        if near.any():
            yield a[near], b[near]
        nodes = nodes[:, ~single]
        if level == BITS or not nodes.shape[1]:
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - level)
        low_a, high_a, low_b, high_b, errors = nodes
        mid_a, mid_b = _first_one(keys, low_a, high_a, bit), _first_one(keys, low_b, high_b, bit)
        same, other = low_a == low_b, low_a != low_b
        down = np.concatenate([
            np.stack([low_a, mid_a, low_b, mid_b, errors]),
            np.stack([mid_a, high_a, mid_b, high_b, errors]),
            np.stack([low_a, mid_a, mid_b, high_b, errors + 1]),
            np.stack([mid_a, high_a, low_b, mid_b, errors + 1])[:, other],
        ], axis=1)
        alone = (down[0] == down[2]) & (down[1] - down[0] == 1)
        alive = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= distance) & ~alone
        waiting.append((level + 1, down[:, alive]))


def _first_one(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """In each range of keys that agree above ``bit``: the first with the bit set."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        one = (keys[np.minimum(mid, len(keys) - 1)] & bit) != 0
        high = np.where(open_ & one, mid, high)
        low = np.where(open_ & ~one, mid + 1, low)
    return low


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` (long) and ``component_id``,
    the smallest id that links of at most ``distance`` differing bits reach.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Equal fingerprints are joined first and take part in the search as one, so
    any number of copies costs no more than one. Every row of ``docs`` gives one
    row; rows that repeat an id repeat the result of their own text.
    """
    prints = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    prints = saved(fingerprints(prints, "text", shingle, seed), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, distance))
    named = distinct.join(groups, distinct.first_id == groups.node, "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    # A document id that occurs with several texts is one node, whose links may reach further than this row's own.
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_links(distinct: DataFrame, distance: int, per_task: int = 200_000) -> DataFrame:
    """Links ``a``, ``b`` between the ``first_id`` of near fingerprints: not all
    pairs, but enough to connect all that are near within each task."""
    blocks = distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    choices = list(combinations(range(blocks), 2))

    def block(i: int) -> str:
        return f"(shiftrightunsigned(fingerprint, {edges[i]}) & {(1 << edges[i + 1] - edges[i]) - 1}L)"

    shared = F.array(*[F.expr(f"struct({n} AS choice, shiftleft({block(i)}, 32) | {block(j)} AS agree)") for n, (i, j) in enumerate(choices)])
    rows = distinct.select("first_id", "fingerprint", F.explode(shared).alias("s")).select("first_id", "fingerprint", "s.*")
    crowded = rows.groupBy("choice", "agree").count().filter("count > 1").select("choice", "agree")
    tasks = 1 + distinct.count() // per_task
    rows = rows.join(crowded, ["choice", "agree"]).withColumn("part", F.pmod(F.xxhash64("agree"), F.lit(tasks)))

    def join_trie(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first = choices[int(key[0])]
        order = [*first, *(i for i in range(blocks) if i not in first)]
        prints, ids = group["fingerprint"].to_numpy().view(np.uint64), group["first_id"].to_numpy()
        keys = np.zeros(len(prints), np.uint64)
        for i in order:  # the shared blocks come first
            width = edges[i + 1] - edges[i]
            keys = keys << np.uint64(width) | prints >> np.uint64(edges[i]) & np.uint64((1 << width) - 1)
        at = np.argsort(keys)
        keys, ids = keys[at], ids[at]
        depth = sum(edges[i + 1] - edges[i] for i in first)
        root = np.arange(len(keys))
        for a, b in trie_pairs(keys, depth, distance):
            root = local_roots(len(keys), np.r_[a, np.arange(len(keys))], np.r_[b, root])
        linked = root != np.arange(len(keys))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return rows.groupBy("choice", "part").applyInPandas(join_trie, "a long, b long")
