"""Text operators against plain definitions, on rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pelagos.llm import bpe, context_tree, language_id, line_dedup, mixing, quality, simhash, url_filter

ODD = [None, "", " \t\n", "one", "a b c a b c", "a b a b a b a", "x\ny\nx\n\n x\ny", "é#ü 日本 & <b>| $5 100%", "w " * 3000, "a b c d\x0ba b\x0cc", "The the THE\r\nthe"]


def _docs(spark, texts=ODD):
    """With extra columns whose names clash with results, and a repeated row."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:1]], "doc_id long, text string, source string, n_words string, Taken string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measurements(spark):
    for row in quality.ledger(_docs(spark)).collect():
        words, lines = _words(ODD[row.doc_id]), [x for x in (ODD[row.doc_id] or "").split("\n") if _words(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)} if len(words) < 100 else set(range(len(words)))
        want = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in ODD[row.doc_id] or ""), len(lines) - len(set(lines)), len(twice)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_repeated_words_of_a_long_text_are_exact(spark):
    draw = np.random.default_rng(8)
    words = [f"w{i}" for i in draw.integers(0, 400, 150_000)]
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    want = len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})
    row = quality.ledger(_docs(spark, [" ".join(words)])).first()
    assert (row.n_words, row.n_repeat_words) == (150_000, want)


def test_tables_are_no_junk_but_symbols_are(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose + "\n" + " | ".join(f"cell{i}" for i in range(60)), " ".join(f"word{i}#$" for i in range(60))]
    kept = quality.keep(quality.ledger(_docs(spark, texts)), quality.POLICIES["prose-v2"])
    assert {r.doc_id: r.kept for r in kept.collect()} == {0: True, 1: False}


def test_policies_and_ablations_read_the_ledger_alone(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (8,)], "failures long")
    policy = quality.POLICIES["length-and-repetition-v1"]
    assert [r.kept for r in quality.keep(rows, policy).orderBy("failures").collect()] == [True, False, False, False, True]
    assert {tuple(r) for r in quality.ablations(rows, policy).collect()} == {("too_few_words", 3, 2), ("repeated_phrases", 1, 0)}
    assert [tuple(r)[1:] for r in quality.ablations(rows.limit(0), policy).collect()] == [(0, 0), (0, 0)]


def test_url_rules(spark):
    rules = [url_filter.site_rule("block", "net/"), url_filter.site_rule("allow", "a.net/en"), url_filter.pattern_rule("block", "any digit host", r"^[^/]*\d"), *url_filter.SPAM_HOSTS]
    want = {
        "http://A.Net/en/x?q": ("a.net", "/en/x", "a.net/en", "allow"), "http://b.a.net/english": ("b.a.net", "/english", "a.net/en", "allow"),
        "https://ba.net/en": ("ba.net", "/en", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"), "http://x9.org/#a/b": ("x9.org", "/", "any digit host", "block"),
        "http://best-casino.org?u=/": ("best-casino.org", "", "host word casino", "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "clash") for u in [*want, None]], "url string, rule string")
    got = url_filter.judge_urls(rows, rules).collect()
    assert len(got) == len(want) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.url] for r in got)


def test_apportionment_equals_dealing_seat_by_seat(spark):
    votes = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.5), ("e", 0.0)]
    for seats in (0, 1, 7, 100):
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda v: v[1] / (2 * won[v[0]] + 1))[0]] += 1
        got = mixing.apportion(spark.createDataFrame(votes, "name string, votes double"), "votes", F.lit(seats)).collect()
        assert {r.name: r.quota for r in got} == {name: won[name] for name, _ in votes}


def test_mix_meets_its_targets_and_cuts_texts_to_them(spark):
    texts = [" ".join(f"w{i}.{k}" for k in range(n)) for i, n in enumerate([700, 5, 40, 300, 1, 900, 60, 2000, 350, 20])]
    docs = _docs(spark, [*texts, None, ""]).withColumn("size", F.size(F.split("text", " ")))
    mixed = mixing.mix(docs.withColumn("size", F.when(F.length("text") > 0, F.col("size"))), block_words=8, shard_words=900)
    rows = mixed.collect()
    assert len(rows) == docs.count() and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixed.collect()), key=str)
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * (r.size or 0)
        taken[r.source] += r.taken
        targets[r.source] = r.target
    total = sum(r.size or 0 for r in rows)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 8 for s, t in targets.items())
    copies = Counter()
    for r in mixing.mixed_texts(mixed).collect():
        copies[r.doc_id] += len(_words(r.text))
        assert set(_words(r.text)) <= set(_words(texts[r.doc_id]))
    assert copies == Counter({r.doc_id: 0 for r in rows}) + sum((Counter({r.doc_id: r.taken}) for r in rows), Counter())


def test_texts_of_a_source_above_its_target_are_cut(spark):
    docs = spark.createDataFrame([(i, "w " * n, source, n) for i, (n, source) in enumerate([(1000, "a"), (1000, "b"), (30, "b")])], "doc_id long, text string, source string, size long")
    mixed = mixing.mix(docs, share=0.5, block_words=8)
    taken = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    assert 0 < taken[0] < 1000 and sum(taken.values()) == pytest.approx(1015, abs=8)
    assert {r.doc_id: len(_words(r.text)) for r in mixing.mixed_texts(mixed).collect()} == taken


def test_boilerplate_goes_by_site_and_copies_count_once(spark):
    rows = [(i, f"menu\nown {i}\n", "a") for i in range(20)] + [(50 + i, f"menu\nown {i}", None) for i in range(3)] + [(100 + i, "same\ncopy", "b") for i in range(30)]
    rows += [(200 + i, f"text {i}", "b") for i in range(9)] + [(300, None, "a"), (301, "menu", "a")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert got[3] == ("own 3\n", 3, 1) and got[51] == ("menu\nown 1", 2, 0) and got[101] == ("same\ncopy", 2, 0)
    assert got[300] == (None, 0, 0) and got[301] == ("", 1, 1)


def test_a_line_on_a_few_hundredths_of_the_pages_is_boilerplate(spark):
    rows = [(i, f"own {i}\nsubscribe" if i % 33 == 0 else f"own {i}", "a") for i in range(200)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, f"own {i}") for i in range(200)}


def test_lines_are_gathered_by_site_after_the_ratio_has_filtered_them(spark):
    plan = line_dedup.boilerplate_lines(_docs(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("collect_list") < plan.index("* 0.01")


def test_encoding_equals_the_tokenizers_library(spark):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "<|endoftext|> a<|endoftext|>", "don't  we'll x  y", "aaaa" * 90, "🎉🎉 १२३ ½"]
    vocabulary = bpe.read_vocabulary()
    for r in bpe.decode(bpe.encode(_docs(spark, texts), vocabulary), vocabulary).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_fingerprints_and_their_groups(spark):
    import xxhash

    def plain(text):
        words = [w.encode().lower() for w in _words(text)]
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = [f"word{i * i % 701}" for i in range(600)]
    near = [" ".join([*base[:k], "other", *base[k + 1:]]) for k in range(0, 600, 40)]
    texts = [*ODD, *near, *near[:2], " ".join(base).upper()]
    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert simhash.near_duplicates(_docs(spark).limit(0)).count() == 0


def test_near_duplicates_without_an_id_or_with_a_repeated_one(spark):
    text = lambda k: " ".join(f"word{k * i * i % 701}" for i in range(1, 90))
    rows = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(3)), (9, text(4)), (8, text(4)), (None, text(4)), (7, text(5))]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, text(1)), (None, text(2)), (7, text(3)), (8, text(4)), (7, text(5))])


def test_trie_join_finds_all_near_pairs():
    draw = np.random.default_rng(2)
    keys = draw.integers(0, 1 << 12, 300, dtype=np.uint64) << np.uint64(40)
    keys = np.unique(keys | draw.integers(0, 4, 300, dtype=np.uint64))
    want = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if int(keys[i] ^ keys[j]).bit_count() <= 3}
    got = [(int(i), int(j)) for a, b in simhash.trie_pairs(keys, 12, 3) for i, j in zip(a, b)]
    assert set(got) == want and len(got) == len(want)


def test_language_model_learns_the_order_of_letters(spark):
    draw = np.random.default_rng(1)
    parts = ["ka", "ri", "mo"]
    made = [" ".join("".join(draw.choice(parts, 6)) for _ in range(60)) for _ in range(60)]
    model = context_tree.train(_docs(spark, made[:50]))
    seen = model.counts.toPandas()
    context = np.unique(seen["event"].to_numpy() & (1 << 40) - 1)
    every = np.concatenate([context | byte << 40 for byte in range(256)])
    n = pd.Series(seen["n"].to_numpy(), seen["event"]).reindex(every, fill_value=0).to_numpy()
    assert (10.0 ** context_tree.log_probabilities(every, n, model.top)).reshape(256, -1).sum(axis=0) == pytest.approx(1, abs=1e-6)
    rows = {r.doc_id: r for r in context_tree.score(_docs(spark, [*made[50:], None, "", *ODD]), model).collect()}
    # Letters alone need about log10(7) = 0.85 a byte; after each known syllable only three letters or an end can follow.
    assert all(-0.4 < rows[i].score / len(made[50 + i]) < 0 for i in range(10))
    assert rows[10].score == rows[11].score and rows[10].n_tokens == rows[10].n_known == 1
    seen = Counter(w for t in [*made[:50], made[0]] for w in [*t.split(), "\n"])
    total, kinds = sum(seen.values()), len(seen)
    assert (model.words, model.vocabulary) == (total, kinds)
    for i in range(10):
        tokens = [*made[50 + i].split(), "\n"]
        assert rows[i].n_known == sum(t in seen for t in tokens)
        assert rows[i].base_score == pytest.approx(sum(np.log10((seen[t] + 1) / (total + kinds + 1)) for t in tokens))


def test_bytes_are_read_with_the_five_before_them():
    for texts in ([b"abcdefg", b"", b"", b"ab", b"abcde", b"x"], [b""], []):
        want = []
        for text in texts:
            padded = b"\xff" * 5 + text + b"\xff"
            want += [int.from_bytes(padded[i::-1][:6], "big") for i in range(5, len(padded))]
        assert context_tree.events(b"".join(t + b"\xff" for t in texts)).tolist() == want


def test_counts_of_slices_are_added_up_by_key():
    keys, n = context_tree._added([(np.array([1, 5, 7]), np.array([2, 1, 1])), (np.array([-3, 5]), np.array([4, 6]))])
    assert (keys.tolist(), n.tolist()) == ([-3, 1, 5, 7], [4, 2, 7, 1])


def test_language_model_stays_finite_for_large_counts():
    # Made-up counts: "a" comes 2^24 times after "aaaaa" and once after "bbbbb"; their sum needs more than 24 bits.
    event = np.array([int.from_bytes(b"a" + x * 5) for x in (b"a", b"b")] + [int.from_bytes(b"baaaaa")])
    for most in (1 << 24, 1 << 40):
        n = np.array([most, 1, 0])
        logs = context_tree.log_probabilities(event, n, context_tree.top(_summed(context_tree.near_nodes(event, n))))
        assert np.isfinite(logs).all() and (logs < 0).all()


def _summed(near):
    return pd.DataFrame(near.T).groupby(0).sum().reset_index().to_numpy().T


def test_language_model_weighs_every_context(spark):
    """Against the recursive definition, on more contexts than 2^15."""
    from functools import cache
    from math import exp, lgamma, log, log10, pi

    draw = np.random.default_rng(5)
    made = ["".join(draw.choice(list("abcdefghijklmnop"), 400)) for _ in range(40)]
    nodes, below = {}, {}
    for t in made:
        line = b"\xff" * 5 + t.encode() + b"\xff"
        for i in range(5, len(line)):
            for bit in range(8):
                start = (256 | line[i]) >> 8 - bit
                for d in range(6):
                    node = start, line[i - d:i]
                    nodes.setdefault(node, [0, 0])[line[i] >> 7 - bit & 1] += 1
                    if d:
                        below.setdefault((start, line[i - d + 1:i]), set()).add(node)
    assert len({c for _, c in nodes}) > 1 << 15

    own = lambda node: lgamma(nodes[node][0] + 0.5) + lgamma(nodes[node][1] + 0.5) - lgamma(sum(nodes[node]) + 1) - log(pi)

    @cache
    def longer(node):
        return sum(map(total, below[node]))

    @cache
    def total(node):
        return own(node) if len(node[1]) == 5 else float(np.logaddexp(own(node), longer(node))) - log(2)

    def one(start, context, d=0):
        node = start, context[5 - d:]
        guess = (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1)
        if d == 5 or (start, context[4 - d:]) not in nodes:
            return guess
        share = 1 / (1 + exp(min(700, longer(node) - own(node))))
        return share * guess + (1 - share) * one(start, context, d + 1)

    asked = [made[3][:50], made[7][100:150], "abcabcabc"]
    want = []
    for t in asked:
        line, log_sum = b"\xff" * 5 + t.encode() + b"\xff", 0
        for i in range(5, len(line)):
            for bit in range(8):
                p = one((256 | line[i]) >> 8 - bit, line[i - 5:i])
                log_sum += log10(p if line[i] >> 7 - bit & 1 else 1 - p)
        want.append(log_sum)
    docs = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_tree.score(docs(asked), context_tree.train(docs(made))).collect()}
    assert [got[i] for i in range(3)] == pytest.approx(want)


def test_languages_of_new_texts(spark):
    draw = np.random.default_rng(3)
    parts = {"aa": ["kur", "tis", "mok"], "bb": ["élo", "ria", "umi"]}
    made = [(" ".join("".join(draw.choice(parts[lang], 3)) for _ in range(30)), lang) for lang in ("aa", "bb") for _ in range(40)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(made)], "doc_id long, text string, lang string")
    network = language_id.train(docs.filter("doc_id % 2 = 0"))
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in language_id.identify(docs.filter("doc_id % 2 = 1"), network).collect())
    got = {r.doc_id: r for r in language_id.identify(_docs(spark), network).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and got[3].lang_pred in ("aa", "bb")
    assert {r.lang_pred for r in language_id.identify(_docs(spark), language_id.train(docs.limit(0))).collect()} == {"und"}
