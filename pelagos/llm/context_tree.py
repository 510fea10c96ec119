"""Language-model scores by context-tree weighting.

The model predicts a text byte by byte, and each byte bit by bit, from up to
five bytes before it. Every context of a tree, from no byte to five, holds
Krichevsky-Trofimov estimates for its own counts, and the tree mixes the
estimates of all depths by how well they have coded the training texts.

The tree holds every context of the corpus. It is cut into buckets by the two
nearest bytes, each weighed in a task of its own; only the contexts of no and of
one byte meet on the driver. Texts don't get the tree: chunks of them ask the
buckets for the bytes and contexts that they hold. A unigram word model with
add-one smoothing serves as a base to compare with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelagos.llm.tables import saved, slices

#: Bytes of the longest context.
DEPTH = 5
#: Follows every text; no UTF-8 text holds this byte.
END = 0xFF
#: Bytes of text that ask for their contexts together.
CHUNK = 32_000_000
#: Bytes of text that are read at once.
SLICE = 1_000_000
#: Most counts of words and contexts that a task holds to add them up.
HELD = 1_500_000


def events(texts: bytes) -> np.ndarray:
    """For each byte of texts that ``END`` closes: the byte, and below it the
    ``DEPTH`` bytes before it, the nearest highest. Before the start of a text
    there are only ends."""
    byte = np.frombuffer(texts, np.uint8)
    before = np.concatenate([np.full(7, END, np.uint8), byte])
    # Eight bytes up to each one, read as a number at every place.
    out = (np.ndarray(len(byte), "<u8", before, strides=(1,)) >> 8 * (7 - DEPTH)).view(np.int64)
    starts = np.r_[0, np.flatnonzero(byte[:-1] == END) + 1][:len(byte)]
    sizes = np.diff(np.r_[starts, len(byte)])
    for within in range(DEPTH):
        out[starts[sizes > within] + within] |= (1 << 8 * (DEPTH - within)) - 1
    return out


def _bucket(event: np.ndarray, buckets: int) -> np.ndarray:
    """By the two nearest bytes."""
    return (event >> 8 * (DEPTH - 2) & 0xFFFF) * 40503 % 65536 % buckets


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Of numbers from 1/2 on; Stirling's series after eight steps up."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up ** 3)
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    return series - np.log(product)


def _own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that a node's own estimator gives to what it has seen."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability that a node's subtree gives to all that the node has
    seen, and the share of the node's own estimator in it."""
    own = _own(zeros, ones)
    return np.logaddexp(own, below) - np.log(2), np.exp(-np.logaddexp(0, below - own))


def _mix(zeros: np.ndarray, ones: np.ndarray, share: np.ndarray, above: np.ndarray) -> np.ndarray:
    """From the parents' ``above`` to the same of their nodes: the probability
    of a one as mixed so far, the weight left for longer contexts, and the
    estimate of the longest context that has seen anything."""
    mixed, left, known = above
    used = zeros + ones > 0
    known = np.where(used, (ones + 0.5) / (zeros + ones + 1), known)
    part = np.where(used, left * share, 0)
    return np.stack([mixed + part * known, left - part, known])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys start, and the run of each key."""
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _trees(event: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """For each of the eight bits, all nodes of two to ``DEPTH`` bytes from the
    counts ``n`` of different events. A node is a beginning of a byte (after a
    leading one) and a context.

    Yields the order of the events by node, their bits, the levels from the
    longest contexts up (zeros, ones, share, run of each node below), and the
    nodes of one byte with zeros, ones and the log-probability below them.
    """
    byte, context = event >> 8 * DEPTH, event & (1 << 8 * DEPTH) - 1
    for bit in range(8):
        node = (256 | byte) >> 8 - bit << 8 * DEPTH | context
        order = np.argsort(node)
        node, is_one, seen = node[order], (byte[order] >> 7 - bit & 1).astype(bool), n[order].astype(np.float64)
        starts, run = _runs(node)
        zeros, ones = (np.add.reduceat(np.where(x, seen, 0), starts) for x in (~is_one, is_one))
        node, total = node[starts], _own(zeros, ones)
        levels = [(zeros, ones, np.ones_like(zeros), run)]
        for depth in range(DEPTH - 1, 0, -1):
            node = node >> 8
            starts, run = _runs(node)
            node = node[starts]
            zeros, ones, below = (np.add.reduceat(x, starts) for x in (zeros, ones, total))
            if depth > 1:
                total, share = _weigh(zeros, ones, below)
                levels.append((zeros, ones, share, run))
        yield order, is_one, levels, run, (node, zeros, ones, below)


def near_nodes(event: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The nodes of one byte: node, zeros, ones, and the log-probability that
    the longer contexts of these events give."""
    return np.concatenate([np.stack(near) for *_, near in _trees(event, n)], axis=1)


def top(near: np.ndarray) -> np.ndarray:
    """``_mix`` of every node of one byte, from the sums of ``near_nodes``."""
    zeros, ones, below = np.zeros((3, 256, 256))
    for table, values in zip((zeros, ones, below), near[1:]):
        table.flat[near[0].astype(np.int64)] = values
    total, share = _weigh(zeros, ones, below)
    root = [x.sum(axis=1) for x in (zeros, ones, total)]
    above = _mix(*root[:2], _weigh(*root)[1], np.array([[0.0], [1.0], [0.5]]))
    return _mix(zeros, ones, share, above[:, :, None]).reshape(3, -1)


def log_probabilities(event: np.ndarray, n: np.ndarray, above: np.ndarray) -> np.ndarray:
    """log10 of the probability of each event's byte after its context, from
    the counts of all events of a bucket (0: only asked for) and ``top``."""
    logs = np.zeros(len(event))
    for order, is_one, levels, run, near in _trees(event, n):
        state = above[:, near[0]]
        for zeros, ones, share, below in levels[::-1]:
            state = _mix(zeros, ones, share, state[:, run])
            run = below
        mixed, left, known = state
        one = (mixed + left * known)[run]
        logs[order] += np.log10(np.where(is_one, one, 1 - one))
    return logs


@dataclass(frozen=True)
class Model:
    """``counts`` has every ``event`` of the training texts with its count
    ``n`` and its bucket of ``buckets``; ``top`` are the shortest contexts,
    weighed. ``common`` are hashes of
    the most frequent words with the counts ``common_counts``; ``rare`` is a
    DataFrame (``word``, ``n``) of all others. ``words`` and ``vocabulary``
    are the numbers of tokens and of different tokens in the training texts."""

    counts: DataFrame
    buckets: int
    top: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray
    rare: DataFrame
    words: int
    vocabulary: int


def _read(texts: pa.Array) -> list[list[bytes]]:
    """The words of each text, with A-Z in lower case. Null has none."""
    return [(t or "").encode("utf-8", "replace").lower().split() for t in texts.to_pylist()]


def _hashes(words: list[list[bytes]]) -> np.ndarray:
    """Of all words, and of the end after each text, in a row."""
    tokens = chain.from_iterable((*text, b"\n") for text in words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64).view(np.int64)


def _joined(words: list[list[bytes]]) -> bytes:
    return b"".join(b" ".join(text) + b"\xff" for text in words)


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys with their counts, from several such pairs."""
    keys, n = (np.concatenate(x) for x in zip(*counts))
    order = np.argsort(keys, kind="stable")
    starts = _runs(keys[order])[0]
    return keys[order][starts], np.add.reduceat(n[order], starts)


def _is_frequent(rows: DataFrame, n: str, most: int) -> Column:
    """Whether ``n`` reaches a bound that at most ``most`` rows reach: the
    least such quarter power of two."""
    sizes = dict(rows.groupBy(F.floor(4 * F.log2(n)).alias("log")).count().collect())
    least = min(p for p in range(4 * 64) if sum(size for log, size in sizes.items() if log >= p) <= most)
    return F.floor(4 * F.log2(n)) >= least


def train(texts: DataFrame, text: str = "text", most_common: int = 1 << 20) -> Model:
    """Learns from all of ``texts``. Null and empty texts count as ends.

    The driver gets the counts of up to ``most_common`` words, the most
    frequent; the other words and all contexts stay tables.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            for is_word, counts in found.items():
                for keys, n in counts:
                    yield pa.RecordBatch.from_pydict({"is_word": pa.repeat(is_word, len(keys)), "key": keys, "n": n})

        def size() -> int:
            return sum(len(keys) for counts in found.values() for keys, _ in counts)

        found = {True: [], False: []}
        for batch in batches:
            for part in slices(batch, text, SLICE):
                words = _read(part.column(text))
                for is_word, keys in ((True, _hashes(words)), (False, events(_joined(words)))):
                    found[is_word].append(np.unique(keys, return_counts=True))
                if size() > HELD:
                    found = {is_word: [_added(counts)] for is_word, counts in found.items()}
                    if size() > HELD // 2:
                        yield from rows()
                        found = {True: [], False: []}
        yield from rows()

    counts = texts.select(text).mapInArrow(count, "is_word boolean, key long, n long")
    counts = saved(counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")), "corpus-counts")

    seen = counts.filter("not is_word").select(F.col("key").alias("event"), "n")
    buckets = min(1 << 16, 32 + seen.count() // (1 << 17))
    seen = seen.withColumn("bucket", (F.shiftright("event", 8 * (DEPTH - 2)).bitwiseAND(F.lit(0xFFFF)) * 40503 % 65536 % buckets).cast("int"))  # as _bucket

    def weigh(table: pa.Table) -> pa.Table:
        node, *sums = near_nodes(table["event"].to_numpy(), table["n"].to_numpy())
        return pa.table({"node": node.astype(np.int64), **dict(zip(("zeros", "ones", "below"), sums))})

    near = seen.groupBy("bucket").applyInArrow(weigh, "node long, zeros double, ones double, below double")
    near = near.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()
    words = counts.filter("is_word").select(F.col("key").alias("word"), "n")
    total, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_common = _is_frequent(words, "n", most_common)
    common = words.filter(is_common).toArrow().to_pandas().sort_values("word")
    return Model(seen, buckets, top(np.stack([c.to_numpy() for c in near.columns])), common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64), words.filter(~is_common), total, vocabulary)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in the training texts), ``base_score`` and ``score``:
    log10 of the probability of the lower-case words in their order and the
    end, by the unigram base and by the context tree.

    All rows stay. A null text scores like an empty one, which is only an end.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.common, model.common_counts))
    buckets, above = model.buckets, spark.sparkContext.broadcast(model.top)
    fields = [f for f in docs.schema.fields if f.name != text]
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def asked(chunk: int, found: list[np.ndarray]) -> dict[str, list]:
        """What a chunk asks of each bucket."""
        event = np.unique(np.concatenate(found), return_counts=True)[0]
        bucket = _bucket(event, buckets)
        order = np.argsort(bucket, kind="stable")
        starts = _runs(bucket[order])[0]
        return {"_chunk": [chunk] * len(starts), "_bucket": bucket[order][starts], "_data": [x.tobytes() for x in np.split(event[order], starts[1:])]}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        row = chunk = TaskContext.get().partitionId() << 40
        found, size = [], 0

        def filled(columns: dict) -> pa.RecordBatch:
            rows = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns and not isinstance(columns[f.name], pa.Array)
                                               else columns.get(f.name, pa.nulls(rows, f.type)) for f in arrow], schema=arrow)

        for batch in batches:
            arrow = pa.schema([*[batch.schema.field(f.name).with_nullable(True) for f in fields], *extra])
            for part in slices(batch, text, SLICE):
                words = _read(part.column(text))
                joined = _joined(words)
                found.append(np.unique(events(joined), return_counts=True)[0])
                if len(found) == 8:
                    found = [np.unique(np.concatenate(found), return_counts=True)[0]]
                size += len(joined)
                yield filled({"_row": [row], "_chunk": [chunk], "_data": [pa.compress(joined, "zstd", asbytes=True)], "n_tokens": [len(joined)]})
                hashes, tokens = np.unique(_hashes(words), return_inverse=True)
                at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
                is_known = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
                gains = np.zeros(len(hashes))
                gains[is_known] = np.log10(counts[at[is_known]] + 1)
                known, gain = is_known[tokens], gains[tokens]
                sizes = np.array([len(w) + 1 for w in words])
                after = np.r_[0, np.cumsum(sizes)]
                sums = lambda x: np.diff(np.r_[0, np.cumsum(x)][after])
                yield filled({f.name: part.column(f.name) for f in fields} | {
                    "_row": row + np.arange(len(words)), "n_tokens": sizes, "n_known": sums(known), "gain": sums(gain),
                    "others": pa.ListArray.from_arrays(np.r_[0, np.cumsum(sums(~known))].astype(np.int32), hashes[tokens[~known]]),
                })
                row += len(words)
                if size >= CHUNK:
                    yield filled(asked(chunk, found))
                    chunk, found, size = row, [], 0
        if found:
            yield filled(asked(chunk, found))

    def answer(asking: pa.Table, seen: pa.Table) -> pa.Table:
        """The events that each chunk asks of a bucket, with their logs."""
        wanted = [np.frombuffer(x.as_buffer(), np.int64) for x in asking["_data"]]
        if not wanted:
            return pa.table({"_chunk": pa.array([], "int64"), "_data": pa.array([], "binary"), "logs": pa.array([], "binary")})
        event = np.unique(np.concatenate([seen["event"].to_numpy(), *wanted]), return_counts=True)[0]
        n = np.zeros(len(event), np.int64)
        n[np.searchsorted(event, seen["event"].to_numpy())] = seen["n"].to_numpy()
        logs = log_probabilities(event, n, above.value)
        return pa.table({"_chunk": asking["_chunk"], "_data": asking["_data"], "logs": pa.array([logs[np.searchsorted(event, x)].tobytes() for x in wanted], "binary")})

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The score of each text of a chunk."""
        event, logs = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in answers[c]]) for c, kind in (("_data", np.int64), ("logs", np.float64)))
        places, rows, scores = pd.Index(event), [], []
        for first, data, size in zip(*(texts[c] for c in ("_row", "_data", "n_tokens"))):
            joined = pa.decompress(data.as_buffer(), size.as_py(), "zstd", asbytes=True)
            starts = np.r_[0, np.flatnonzero(np.frombuffer(joined, np.uint8) == END)[:-1] + 1]
            scores.append(np.add.reduceat(logs[places.get_indexer(events(joined))], starts))
            rows.append(first.as_py() + np.arange(len(starts)))
        return pa.table({"_row": np.concatenate(rows), "score": np.concatenate(scores)})

    extra = [pa.field(name, kind) for name, kind in (("_row", pa.int64()), ("_chunk", pa.int64()), ("_bucket", pa.int32()), ("_data", pa.binary()), ("n_tokens", pa.int64()),
                                                     ("n_known", pa.int64()), ("gain", pa.float64()), ("others", pa.list_(pa.int64())))]
    schema = f"{plain}, _row long, _chunk long, _bucket int, _data binary, n_tokens long, n_known long, gain double, others array<long>"
    # Three kinds of rows: texts with their words, slices of joined texts, and what chunks ask of buckets.
    table = saved(docs.mapInArrow(run, schema.lstrip(", ")), "scores")
    rows = table.filter("_chunk is null")
    asking = table.filter("_bucket is not null").select("_chunk", "_bucket", "_data")
    answers = asking.groupBy("_bucket").cogroup(model.counts.groupBy("bucket")).applyInArrow(answer, "_chunk long, _data binary, logs binary")
    joined = table.filter("_chunk is not null and _bucket is null").select("_chunk", "_row", "_data", "n_tokens")
    scores = joined.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(add_up, "_row long, score double")
    rest = (rows.select("_row", F.explode("others").alias("word")).join(model.rare, "word").groupBy("_row")
            .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain")))
    unit = float(np.log10(model.words + model.vocabulary + 1))
    return rows.join(scores, "_row").join(rest, "_row", "left").select(
        *[F.col(f"`{f.name}`") for f in fields], "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"), "score")
