"""The whole pipeline on a few documents made up for the test."""

import corpus_pipeline
from pelagos.llm.bpe import TokenBytes, read_vocabulary
from pelagos.llm.tables import only_numbered

WORDS = "river stone light garden window summer paper silver market bridge winter letter morning colour forest engine harbour island candle mirror".split()


def _prose(seed, n=90):
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + ("." if i % 9 == 8 else "") for i in range(n))


def test_pipeline_keeps_one_copy_and_drops_junk(spark, tmp_path):
    texts = {i: _prose(i) for i in range(1, 9)} | {20: _prose(3), 21: "too short", 22: None, 23: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    table = TokenBytes(read_vocabulary())
    assert {r.doc_id for r in found} <= set(range(1, 9)) and len({r.doc_id for r in found}) >= 5
    assert [r.doc_id for r in found if table.decode(r.token_ids).strip() not in texts[r.doc_id]] == []


def test_pipeline_accepts_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rows_are_kept_by_their_bits(spark):
    numbers = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, (1 << 33) + 5, (5 << 33) + 40000]
    rows = spark.createDataFrame([(n + d, "x") for n in numbers for d in (0, 100_000)], "n long, text string")
    kept = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert sorted(r.n for r in only_numbered(rows, kept, "n").collect()) == numbers
