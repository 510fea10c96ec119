"""Hard negatives for contrastive training, by exact scores without products.

Vectors become whole numbers, and a row's numbers are stored as bit planes: one
byte holds the same bit of eight dimensions. For eight dimensions of an anchor
there are only 256 sums of a subset of its numbers. They are computed once, and
a byte of a plane looks its sum up. Shifting and adding the sums of all planes
gives the exact inner product (the method of the Four Russians).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelagos.llm.tables import saved


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers (rows, dimensions) as bytes (planes, groups of eight
    dimensions, rows), in two's complement, the lowest bits first."""
    top = max(int(numbers.max(initial=0)), ~int(numbers.min(initial=0)))
    planes = [np.packbits(numbers >> k & 1, axis=1, bitorder="little").T for k in range(top.bit_length() + 1)]
    return np.stack(planes)


def subset_sums(numbers: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """For anchors (rows, dimensions): the sums of all subsets of every eight
    dimensions, shaped (groups, 256, rows). Bit i of the index takes dimension i."""
    rows, dimensions = numbers.shape
    padded = np.zeros((-dimensions % 8 + dimensions, rows), kind)
    padded[:dimensions] = numbers.T
    sums = np.zeros((len(padded) // 8, 256, rows), kind)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + padded[i::8, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors, shaped (rows, anchors)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for k in range(len(planes) - 1, -1, -1):
        total <<= 1
        for of_group, table in zip(planes[k], sums):
            np.take(table, of_group, axis=0, out=looked_up, mode="clip")
            total += looked_up
        if k == len(planes) - 1:  # the sign bit counts against the others
            np.negative(total, out=total)
    return total


class Best:
    """The ``k`` highest scores of every column so far. Rows come in order, and
    ties go to the earlier one."""

    def __init__(self, columns: int, k: int) -> None:
        self.k = k
        self.least = np.full(columns, np.iinfo(np.int64).min)  # what a further row must exceed
        self.found = np.empty((3, 0), np.int64)  # column, negated score, row

    def add(self, score: np.ndarray, eligible: np.ndarray, first_row: int) -> None:
        row, column = np.nonzero(eligible & (score > self.least))
        if len(row):
            found = np.concatenate([self.found, [column, -score[row, column].astype(np.int64), row + first_row]], axis=1)
            found = found[:, np.lexsort(found[::-1])]
            place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
            last = place == self.k - 1
            self.least[found[0, last]] = -found[1, last]
            self.found = found[:, place < self.k]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < pc.list_value_length(lists).to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def mine(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256,
         anchors_per_task: int = 2048, rows_per_task: int = 16_384) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels that score ``lowest`` to
    ``highest`` percent of the positive: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    A component x counts as floor(scale * x), a score is the inner product with
    the anchor, and ties go to the smaller id. ``anchors`` is a condition on the
    columns of ``vectors``. Rows take no part if their id, label or vector is
    null, or a component is null or not finite. Of rows that repeat an id, the one
    with the smallest label and vector counts. A shorter vector counts as if
    filled up with zeros. Scores beyond 63 bits are an error.

    Anchors and rows meet in blocks, each pair of blocks in a task of its own, so
    no task grows with the table or with a label.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{embedding}`").cast("array<double>").alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.filter(F.coalesce(usable, F.lit(False))).select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale)).alias("v"), "anchor").alias("row"))
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-number-vectors")

    every = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    n, n_anchors, width, largest = (x or 0 for x in every)
    if width * largest**2 >= 1 << 62:
        raise ValueError("the scores of these vectors don't fit into 64 bits")
    kind = np.int32 if width * largest**2 < 1 << 30 else np.int64
    blocks, parts = 1 + n_anchors // anchors_per_task, 1 + n // rows_per_task
    place = lambda of, count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(of)
    everywhere = lambda of, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(of)

    def met(asking: DataFrame, search: Callable[[pa.Table, pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
        """``search`` on every pair of a block of ``asking`` and a block of rows."""
        asked = asking.select("id", "label", "v", "asks", place("block", blocks), everywhere("part", parts))
        given = rows.select("id", "label", "v", F.lit(None).cast("array<struct<id:long,score:long>>").alias("asks"), everywhere("block", blocks), place("part", parts))

        def run(both: pa.Table) -> pa.Table:
            both = both.sort_by("id")
            asks = pc.is_valid(both["asks"])
            columns = search(both.filter(asks), both.filter(pc.invert(asks)))
            names = [field.split(" ")[0] for field in schema.split(", ")]
            return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

        return asked.unionByName(given).groupBy("block", "part").applyInArrow(run, schema)

    def scored(asked: pa.Table, given: pa.Table, best: Callable[[slice, slice, np.ndarray], None]) -> None:
        """Calls ``best`` with blocks of scores small enough for the caches."""
        numbers, planes = _matrix(asked["v"], width), bit_planes(_matrix(given["v"], width))
        for a in range(0, len(numbers), 256):
            sums = subset_sums(numbers[a:a + 256], kind)
            for r in range(0, planes.shape[2], 1024):
                best(slice(a, a + 256), slice(r, r + 1024), scores(planes[:, :, r:r + 1024], sums))

    def find_positives(asked: pa.Table, given: pa.Table) -> tuple:
        out = [np.empty((3, 0), np.int64)]
        for value in pc.unique(asked["label"]):
            a, g = (side.filter(pc.equal(side["label"], value)) for side in (asked, given))
            if not a.num_rows or not g.num_rows:
                continue
            ids, others = a["id"].to_numpy(), g["id"].to_numpy()
            found = {}

            def keep(columns: slice, some: slice, score: np.ndarray) -> None:
                best = found.setdefault(columns.start, Best(score.shape[1], positives))
                best.add(score, others[some, None] != ids[columns], some.start)

            scored(a, g, keep)
            out += [np.stack([ids[start + best.found[0]], others[best.found[2]], -best.found[1]]) for start, best in found.items()]
        return tuple(np.concatenate(out, axis=1))

    def find_negatives(asked: pa.Table, given: pa.Table) -> tuple:
        out = [np.empty((5, 0), np.int64)]
        if asked.num_rows and given.num_rows:
            labels = pa.concat_tables([asked.select(["label"]), given.select(["label"])]).combine_chunks()["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            own, other = labels[:asked.num_rows], labels[asked.num_rows:]
            ids, others = asked["id"].to_numpy(), given["id"].to_numpy()
            asks = asked["asks"].to_pylist()
            wanted = np.array([[(p["id"], p["score"]) for p in row] + [(-1, -1)] * (positives - len(row)) for row in asks], np.int64)
            low, high = -(-lowest * wanted[:, :, 1] // 100), highest * wanted[:, :, 1] // 100  # of no positive, or one below 0: nothing lies between
            found = {}

            def keep(columns: slice, some: slice, score: np.ndarray) -> None:
                differs = other[some, None] != own[columns]
                for p in range(positives):
                    best = found.setdefault((columns.start, p), Best(score.shape[1], negatives))
                    best.add(score, differs & (score >= low[columns, p]) & (score <= high[columns, p]), some.start)

            scored(asked, given, keep)
            for (start, p), best in found.items():
                column = start + best.found[0]
                out.append(np.stack([ids[column], wanted[column, p, 0], wanted[column, p, 1], others[best.found[2]], -best.found[1]]))
        return tuple(np.concatenate(out, axis=1))

    def first(found: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col(score).desc(), other))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    asking = rows.filter("anchor").withColumn("asks", F.array().cast("array<struct<id:long,score:long>>"))
    near = met(asking, find_positives, "anchor_id long, positive_id long, score long")
    near = first(near, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("asks"))
    asking = saved(rows.filter("anchor").join(near, "id"), "anchors-with-positives")
    far = met(asking, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
