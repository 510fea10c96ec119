"""Near-duplicate vectors by E8 lattice hashing.

Each table projects the unit vectors to eight dimensions at random and decodes
them to the nearest point of the E8 lattice, the densest packing there. Near
vectors land in the same or in neighbouring cells of some table, so a vector
also visits the few cells that it lies closest to. All pairs that meet in a
cell are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.llm.components import connected_components, local_roots
from pelagos.llm.tables import saved


def _minimal_vectors() -> np.ndarray:
    """The 240 lattice points nearest to the origin, in halves of the unit."""
    whole = [np.eye(8, dtype=int)[i] * 2 * a + np.eye(8, dtype=int)[j] * 2 * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [signs for signs in product((1, -1), repeat=8) if np.prod(signs) == 1]
    return np.array([*whole, *half])


NEIGHBOURS = _minimal_vectors()


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """For rows of eight numbers: the nearest E8 point, in halves of the unit.

    E8 holds the integer points with an even sum, and the same moved by one
    half in every coordinate, so the nearer of the two candidates is it."""
    best = None
    for shift in (0.0, 0.5):
        point = np.rint(x - shift)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        off = x[odd] - shift - point[odd]
        worst = np.abs(off).argmax(axis=1)  # round the most doubtful coordinate the other way
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
        point += shift
        miss = ((x - point) ** 2).sum(axis=1)
        best = (point, miss) if best is None else (np.where((miss < best[1])[:, None], point, best[0]), np.minimum(miss, best[1]))
    return (2 * best[0]).astype(np.int64)


class Lattices:
    """Cells of unit vectors in a number of tables.

    ``scale`` sets how fine the cells are against the distance of near vectors;
    ``probes`` is the number of neighbouring cells that a vector visits too."""

    def __init__(self, dimensions: int, tables: int, probes: int, scale: float, seed: int) -> None:
        draw = np.random.default_rng([seed, dimensions])
        self.tables, self.probes = tables, probes
        self.directions = draw.normal(size=(dimensions, 8 * tables)) * scale
        self.offsets = draw.random(8 * tables)
        self.mixers = draw.integers(1, 1 << 62, size=8, dtype=np.int64) | 1

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Hashes of shape (vectors, tables, 1 + probes), each vector's own cell first."""
        out = np.empty((len(unit), self.tables, 1 + self.probes), np.int64)
        moved = unit @ self.directions + self.offsets
        for t in range(self.tables):
            x = moved[:, 8 * t:8 * t + 8]
            home = nearest_lattice_points(x)
            side = (x - home / 2) @ NEIGHBOURS.T  # large towards the neighbours that are close
            near = np.argpartition(-side, self.probes, axis=1)[:, :self.probes]
            points = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[near]], axis=1)
            out[:, t] = (points * self.mixers).sum(axis=2)  # wraps around, as a hash may
        return out


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1)[:, None]  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows ** 2).sum(axis=1))[:, None]


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = 0.98,
                    tables: int = 5, probes: int = 4, scale: float = 1.0, seed: int = 0, block: int = 4096) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with the same
    label and a cosine of at least ``cosine``), ``component_id`` (the smallest
    id that links reach) and ``kept`` (it is that id).

    Vectors link with nothing if their label is null, or if they are null,
    empty or zero, or hold a null or non-finite component; neither do vectors
    of different lengths. Repeated rows count as vectors of their own.

    With the default tables a pair at the very limit of 0.98 is missed about
    once in 10,000 times, and a nearer one less often. Equal vectors are
    searched for as one. Cells with more than ``block`` vectors are compared
    block by block in separate tasks, which return sums and no pairs.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").alias("embedding"), F.col(f"`{label}`").alias("label"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0)
    distinct = saved(rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    found = saved(_compare(distinct, cosine, tables, probes, scale, seed, block), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compare(distinct: DataFrame, cosine: float, tables: int, probes: int, scale: float, seed: int, block: int, per_task: int = 20_000) -> DataFrame:
    """Rows ``id``, ``links``, ``root`` whose links add up to each vector's."""

    def cells_of(units: np.ndarray) -> np.ndarray:
        return Lattices(units.shape[1], tables, probes, scale, seed).cells(units)

    def visit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                cells = cells_of(_units(part["embedding"]))
                each = tables * (1 + probes)
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), each), "label": np.repeat(part["label"].to_numpy(), each),
                    "tab": np.tile(np.repeat(np.arange(tables, dtype=np.int32), 1 + probes), len(part)), "cell": cells.ravel(),
                    "home": np.tile(np.arange(each) % (1 + probes) == 0, len(part)),
                })

    label_type = distinct.schema["label"].dataType.simpleString()
    visits = saved(distinct.select("id", "label", "embedding").mapInPandas(visit, f"id long, label {label_type}, tab int, cell long, home boolean"), "lattice-cells")
    crowded = visits.groupBy("label", "tab", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("used")).filter("n > 1 and used")
    met = visits.join(crowded, ["label", "tab", "cell"]).withColumn("blocks", F.floor((F.col("n") - 1) / block).cast("int") + 1)
    met = met.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # A task compares the homes of one block with the visitors of one block; homes visit their own cell.
    sides = F.array(F.struct(F.col("home").alias("is_home"), F.col("own").alias("i"), F.col("other").alias("j")),
                    F.struct(F.lit(False).alias("is_home"), F.col("other").alias("i"), F.col("own").alias("j")))
    sides = F.filter(sides, lambda s: s["is_home"] | (s["j"] == F.col("own")))
    met = met.select("id", "label", "tab", "cell", F.explode(F.array_distinct(sides)).alias("s")).select("id", "label", "tab", "cell", "s.*")
    met = met.join(distinct.select("id", "embedding", "copies"), "id")

    tasks = 1 + distinct.count() // per_task
    met = met.withColumn("part", F.pmod(F.xxhash64("label", "cell", "i", "j"), F.lit(tasks)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        everyone = rows.drop_duplicates("id").reset_index(drop=True)
        units = np.empty(len(everyone), object)
        for _, same in everyone.groupby(everyone["embedding"].map(len)):
            units[same.index] = list(_units(same["embedding"]))
        place = pd.Series(np.arange(len(everyone)), everyone["id"])[rows["id"]].to_numpy()
        size, is_home = rows["embedding"].map(len).to_numpy(), rows["is_home"].to_numpy()
        pairs = [np.empty((2, 0), np.int64)]
        for at in rows.groupby(["label", "cell", "i", "j", size]).indices.values():
            homes, guests = place[at[is_home[at]]], place[at[~is_home[at]]]
            if len(homes) and len(guests) and (len(guests) > 1 or homes[0] != guests[0]):
                x, y = np.nonzero(np.stack(units[homes]) @ np.stack(units[guests]).T >= cosine)
                pairs.append(np.stack([homes[x], guests[y]])[:, homes[x] != guests[y]])
        a, b = np.concatenate(pairs, axis=1)
        if not len(a):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        first = _first_meeting(everyone, a, b, int(rows["tab"].iloc[0]), cells_of)
        links = np.zeros(len(everyone), np.int64)
        copies, ids = everyone["copies"].to_numpy(), everyone["id"].to_numpy()
        np.add.at(links, a[first], copies[b[first]])
        np.add.at(links, b[first], copies[a[first]])
        root = local_roots(len(everyone), a, b)
        out = pd.DataFrame({"id": ids, "links": links, "root": ids[root]})
        return out[(links > 0) | (ids != ids[root])]

    return met.groupBy("tab", "part").applyInPandas(compare, "id long, links long, root long")


def _first_meeting(vectors: pd.DataFrame, home: np.ndarray, guest: np.ndarray, table: int, cells_of) -> np.ndarray:
    """Which of the pairs, found in ``home``'s cell of ``table``, don't meet
    anywhere before: in an earlier table, or here in the smaller id's cell."""
    used, where = np.unique(np.r_[home, guest], return_inverse=True)
    size = vectors["embedding"][used].map(len).to_numpy()
    cells = np.empty((len(used), *cells_of(np.ones((1, 1))).shape[1:]), np.int64)
    for n in np.unique(size):
        cells[size == n] = cells_of(_units(vectors["embedding"][used[size == n]]))
    h, g = cells[where[:len(home)]], cells[where[len(home):]]
    at_home = (h[:, :, :1] == g).any(axis=2)  # the guest visits the home's cell, by table
    at_guest = (g[:, :, :1] == h).any(axis=2)
    before = (at_home | at_guest)[:, :table].any(axis=1)
    ids = vectors["id"].to_numpy()
    return ~before & ~(at_guest[:, table] & (ids[guest] < ids[home]))
