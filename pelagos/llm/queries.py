"""The operators with production settings over a folder of tables.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.llm import bpe, context_tree, language_id, lattice_dedup, line_dedup, mixing, quality, secrets, simhash, token_alignment, url_filter
from pelagos.llm.tables import saved, word_count


def _table(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet").select(*columns)


def boilerplate_free_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that over a hundredth of their source's documents carry."""
    return line_dedup.drop_boilerplate(_table(spark, tables, "documents", "doc_id", "source", "text"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix by source weights 5, 2, 1 takes of every document."""
    docs = _table(spark, tables, "documents", "doc_id", "source", "text")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mixing.mix(sizes, weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


#: Site rules of the crawl, longest first in force.
SITE_RULES = (
    url_filter.site_rule("block", "net/"),
    url_filter.site_rule("allow", "example.net/en/"),
    url_filter.site_rule("block", "example.com/de/"),
    url_filter.site_rule("allow", "org/fr/"),
)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The site rule that decides each page's URL, and the verdict. Where no
    site rule fits, hosts that advertise spam goods are blocked."""
    judged = url_filter.judge_urls(_table(spark, tables, "pages", "page_id", "url"), SITE_RULES + url_filter.SPAM_HOSTS)
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(is_site_rule, F.col("rule")).alias("rule"), "verdict",
                         F.when(~is_site_rule, F.col("rule")).alias("pattern"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality.ledger(_table(spark, tables, "documents", "doc_id", "text"))
    base = quality.policy_mask(quality.POLICIES["length-and-repetition-v1"])
    kept = quality.keep(rows, quality.POLICIES["prose-v2"])
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (F.col("failures").bitwiseAND(F.lit(base)) != 0).alias("base_failed"), "kept", "failures")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    vocabulary = bpe.read_vocabulary()
    tokens = bpe.encode(_table(spark, tables, "documents", "doc_id", "text"), vocabulary).drop("text")
    tokens = bpe.decode(tokens, vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    found = simhash.near_duplicates(_table(spark, tables, "documents", "doc_id", "text"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more."""
    return lattice_dedup.near_duplicates(_table(spark, tables, "embeddings", "vec_id", "embedding", "label"), cosine=0.98)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, tables, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language_id.train(docs.filter(~held_out), texts_per_language=300)
    found = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a context tree and a unigram
    base, both learned from six sevenths of the documents."""
    docs = _table(spark, tables, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = context_tree.train(docs.filter(~held_out))
    scored = context_tree.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.words).cast("long").alias("train_tokens"), "base_score", "score")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all secrets in every document, with a digest of those of known form."""
    found = secrets.find_secrets(_table(spark, tables, "documents", "doc_id", "text")).select("doc_id", "secrets")
    known = [d.kind for d in secrets.KNOWN_FORMS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[number_of(kind).alias(f"n_{kind}") for kind in known],
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(known))), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document."""
    docs = _table(spark, tables, "documents", "doc_id", "text")
    aligned = token_alignment.align(docs, token_alignment.read_vocabularies()).drop("text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = saved(aligned.select(*[c for c in aligned.columns if c != "groups"], digest), "aligned-documents")
    return token_alignment.link_support(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
