"""Token alignment against comparisons of all tokens of a text."""

import random

import numpy as np

from pelagos.llm import token_alignment as ta

TEXTS = [None, "", " ", "one", "two  spaces", "naïve 日本語 😀 text\nwith lines", "<|endoftext|> and <s>", "aaaaaaa " * 50, "internationalisation of tokenizers", "one"]


def test_gallop_finds_the_first_number_not_smaller():
    draw = random.Random(3)
    for _ in range(300):
        long = sorted(draw.sample(range(500), draw.randint(1, 200)))
        short = sorted({*draw.sample(range(long[-1] + 1), draw.randint(0, min(20, long[-1]))), long[-1]})
        assert ta.gallop(short, long) == np.searchsorted(long, short).tolist()
    assert ta.gallop([], []) == []


def test_overlaps_equal_a_comparison_of_all_tokens():
    draw = random.Random(4)
    for _ in range(200):
        n = draw.randint(1, 40)
        a, b = (np.array(sorted({*draw.sample(range(1, n + 1), draw.randint(0, n)), n})) for _ in range(2))
        i, j, a_closes, b_closes = ta.overlaps(a, b)
        ranges_a, ranges_b = (list(zip([0, *ends], ends)) for ends in (a.tolist(), b.tolist()))
        want = {(x, y) for x, (s, e) in enumerate(ranges_a) for y, (u, v) in enumerate(ranges_b) if s < v and u < e}
        assert len(i) == len(want) and set(zip(i.tolist(), j.tolist())) == want
        assert (a[a_closes].tolist(), b[b_closes].tolist()) == (sorted({*a} & {*b}),) * 2


def test_groups_and_support_of_real_vocabularies(spark):
    files = ta.read_vocabularies()
    pair = ta.TokenizerPair(files)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, Groups string")
    aligned = ta.align(rows, files)
    aligned.cache()
    groups = {r.doc_id: r.groups for r in aligned.collect()}
    links = {}
    for i, text in enumerate(TEXTS):
        sides = [[[int(t) for t in side.split(",")] for side in group.split("|")] for group in groups[i].split(";") if group]
        assert all(b"".join(pair.bytes_a[t] for t in a) == b"".join(pair.bytes_b[t] for t in b) for a, b in sides)
        assert b"".join(pair.bytes_a[t] for a, _ in sides for t in a).decode() == (f" {text}" if text else "")
        a, b = ([t for side in sides for t in side[k]] for k in (0, 1))
        ends = [np.cumsum([len(table[t]) for t in side]) for side, table in ((a, pair.bytes_a), (b, pair.bytes_b))]
        links[i] = [(a[x], b[y]) for x in range(len(a)) for y in range(len(b)) if ends[0][x] > ends[1][y] - len(pair.bytes_b[b[y]]) and ends[1][y] > ends[0][x] - len(pair.bytes_a[a[x]])]
    count = {p: sum(p in found for found in links.values()) for found in links.values() for p in found}
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    want = {i: (len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found)) for i, found in links.items()}
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in ta.link_support(aligned).collect()} == want
    assert want[3] == want[9] and want[0] == (0, 0, 0)


def test_very_long_white_space_is_encoded():
    pair = ta.TokenizerPair(ta.read_vocabularies())
    a, b = pair.encode("x" + " " * 1_200_000 + "y")
    assert pair.size_a[a].sum() == pair.size_b[b].sum() == 1_200_003
