"""Vector groups, connected components and token files, by brute force."""

import numpy as np

from pelagos.llm import lattice_dedup
from pelagos.llm.components import connected_components, local_roots
from pelagos.llm.token_files import document_lengths


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, k) for k in range(30, 50)] + [(60, 60), (71, 70), (70, 71)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 30 for i in range(30, 51)} | {60: 60, 70: 70, 71: 70}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(25, 16))
    vectors = [(b + draw.normal(size=16) * s).astype(np.float32).tolist() for b in base for s in (0, 0.1, 0.15, 0.2)]
    vectors += [(base[0] + 0.01 * draw.normal(size=16)).astype(np.float32).tolist() for _ in range(60)] + [vectors[8]] * 5
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *vectors[0][1:]], [float("inf"), *vectors[0][1:]], vectors[0][:15]]
    rows = [(i, v, None if i % 29 == 5 else i % 7 // 6) for i, v in enumerate([*vectors, *bad])]
    n = len(vectors)
    unit = np.array(vectors, float) / np.linalg.norm(np.array(vectors, float), axis=1)[:, None]
    label = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(rows[:n])])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    root = local_roots(n, *np.nonzero(near))
    found = lattice_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block=16)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    want = {i: (int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(n)} | {i: (0, i, True) for i in range(n, len(rows))}
    assert got == want


def test_token_files_of_any_block_size(spark, tmp_path):
    end = 9
    files = {"a.bin": [1, 2, 9, 9, 3, 3, 3, 3, 3, 3, 3, 9, 4], "b.bin": [9], "c.bin": [], "d.bin": [5] * 11, "e.bin": [6, 9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    want = {("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 7, True), ("a.bin", 3, 12, 1, False),
            ("b.bin", 0, 0, 0, True), ("d.bin", 0, 0, 11, False), ("e.bin", 0, 0, 1, True)}
    for block in (2, 100):
        rows = document_lengths(spark, f"file://{tmp_path}", end, block_tokens=block).collect()
        assert {(r.file.rpartition("/")[2], r.document, r.start, r.n_tokens, r.closed) for r in rows} == want
