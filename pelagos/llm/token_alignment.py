"""Alignment of two tokenizers: which tokens of one cover which of the other.

Both cut the same bytes. Where a token of either ends at the same byte, the text
falls into groups of tokens that cover each other. The shorter list of token ends
gallops through the longer one: from the last place found it doubles its steps
until it has gone too far, then searches in between. The places found are ranks,
and their differences say which tokens overlap.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pelagos.llm.bpe import PIECES, byte_letters, read_vocabulary
from pelagos.llm.tables import arrow_columns, saved, slices

#: Columns that ``align`` appends.
ALIGNMENT = T.StructType([
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
    T.StructField("groups", T.StringType()), T.StructField("slice", T.LongType()),
    *[T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("link_a", "link_b", "link_times")],
])


@dataclass(frozen=True)
class Vocabularies:
    """The contents of a byte-level vocabulary in the ``tokenizers`` library's
    JSON form (A) and of a SentencePiece model (B)."""

    a: str
    b: bytes


def read_vocabularies(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Vocabularies:
    """Both files, by default from the folder that ``TOKENIZER_DIR`` names. Only
    the driver reads them."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, b), "rb") as f:
        return Vocabularies(read_vocabulary(os.path.join(folder, a)), f.read())


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    #: A run of white space from which on the fast encoder runs out of stack.
    LONG_SPACE = 100_000

    def __init__(self, files: Vocabularies) -> None:
        import sentencepiece
        import tiktoken

        spec, letters = json.loads(files.a), byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.definition = files.a
        self.fast = tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        ids = range(self.pieces.get_piece_size())
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.pieces.id_to_piece(i)]]
        self.size_a, self.size_b = (np.array([len(t) for t in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        # How each token is written in the text form of the groups: within its side, and at the side's end.
        self.written = [f"{i}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for end in ends for i in range(size)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a space and the text by A, and of the text by B, which adds
        the space. None at all if B doesn't give back these bytes; A, which knows
        every single byte, always does."""
        if len(text) >= self.LONG_SPACE and re.search(r"\s{%d}" % self.LONG_SPACE, text):
            a = self._whole_library().encode(" " + text, add_special_tokens=False).ids
        else:
            a = self.fast.encode_ordinary(" " + text)
        b = self.pieces.encode(text)
        same = text and b"".join(map(self.bytes_b.__getitem__, b)) == (" " + text).encode()
        return (np.array(a, np.int64), np.array(b, np.int64)) if same else (np.empty(0, np.int64), np.empty(0, np.int64))

    @lru_cache(1)
    def _whole_library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each number of ``short``: the place of the first number in ``long``
    that isn't smaller. Both ascend, and end with the same number."""
    places, low, last = [], 0, len(long) - 1
    for end in short:
        if long[low] < end:
            low += 1
            if long[low] < end:
                step = 1
                while low + step < last and long[low + step] < end:
                    low += step
                    step *= 2
                low = bisect_left(long, end, low + 1, min(low + step, last))
        places.append(low)
    return places


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the ends of the tokens of two tokenizers over the same bytes: all pairs
    (i, j) whose ranges overlap, in order, and which tokens of A and of B end a group."""
    swapped = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swapped else (a_ends, b_ends)
    places = np.array(gallop(short.tolist(), long.tolist()), np.int64)
    closes = long[places] == short
    first = np.r_[0, (places + closes)[:-1]][:len(places)]  # the next token after a common end, else the same one again
    counts = places - first + 1
    i = np.repeat(np.arange(len(short)), counts)
    j = np.arange(len(i)) + np.repeat(first - np.cumsum(counts) + counts, counts)
    also = np.zeros(len(long), bool)
    also[places[closes]] = True
    return (j, i, also, closes) if swapped else (i, j, closes, also)


@lru_cache(1)
def _pair(files: Vocabularies) -> TokenizerPair:
    return TokenizerPair(files)


def _align(pair: TokenizerPair, texts: list[str | None]) -> dict[str, pa.Array]:
    """The alignments of some texts, which are taken as one long text."""
    encoded = [pair.encode(t or "") for t in texts]
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*encoded))
    a_of, b_of = (np.cumsum([0, *map(len, side)]) for side in zip(*encoded))  # where each text's tokens begin
    i, j, a_closes, b_closes = overlaps(np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b]))

    # In the text form, a group's tokens of A come before those of B.
    a_at, b_at = np.flatnonzero(a_closes), np.flatnonzero(b_closes)
    group_a, group_b = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.r_[0, b_at + 1][group_a]] = a + a_closes * len(pair.bytes_a)
    written[np.arange(len(b)) + (a_at + 1)[group_b]] = b + b_closes * len(pair.bytes_b) + 2 * len(pair.bytes_a)
    words = list(map(pair.written.__getitem__, written.tolist()))
    groups = ["".join(words[s:e])[:-1] for s, e in zip((a_of + b_of)[:-1], (a_of + b_of)[1:])]

    # Each text's different pairs of ids, with their number.
    text = np.searchsorted(a_of, np.arange(len(a)), "right") - 1
    pairs, times = np.unique((text * len(pair.bytes_a) + a)[i] * len(pair.bytes_b) + b[j], return_counts=True)
    pairs, right = np.divmod(pairs, len(pair.bytes_b))
    text, left = np.divmod(pairs, len(pair.bytes_a))
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    lists = {"link_a": left, "link_b": right, "link_times": times}
    return {
        "n_a": pa.array(np.diff(a_of)), "n_b": pa.array(np.diff(b_of)),
        "n_groups": pa.array(np.diff(np.searchsorted(a_at, a_of))), "groups": pa.array(groups, pa.string()),
    } | {name: pa.ListArray.from_arrays(ends, values.astype(np.int32)) for name, values in lists.items()}


def align(docs: DataFrame, files: Vocabularies, text: str = "text") -> DataFrame:
    """Appends the alignment of every whole text.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups. ``groups`` writes
    the groups out as ``a1,a2|b1;a3|b2,b3``. ``link_a``, ``link_b`` and
    ``link_times`` list the pairs of ids whose tokens overlap and how often they
    do. ``slice`` numbers the few megabytes of text a row was aligned with.

    Names of special tokens are plain text. A null or empty text, or one that a
    tokenizer alters, has no tokens: zeros, an empty string and empty lists.
    Input columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text):
                found = _align(_pair(shared.value), part.column(text).to_pylist())
                found["slice"] = pa.array(np.full(part.num_rows, number))
                yield arrow_columns(part, {f.name: found[f.name] for f in ALIGNMENT})
                number += 1

    new = {name.lower() for name in ALIGNMENT.names}
    return docs.mapInArrow(run, T.StructType([*[f for f in docs.schema if f.name.lower() not in new], *ALIGNMENT]))


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the corpus supports each row's links: ``aligned`` without its
    lists and ``slice``, but with ``n_links``, ``n_best`` and ``count_sum``.

    A pair of ids counts the rows that hold it linked. ``n_best`` counts links
    whose pair has the highest count of its A id, ``count_sum`` adds up the counts
    of all links. Store ``aligned`` first, as it is read three times.

    The pairs of a slice are looked up once for all its rows, so what is joined
    is some hundred times less than all links.
    """
    pairs = F.explode(F.arrays_zip("link_a", "link_b")).alias("pair")
    held = aligned.select("slice", pairs).groupBy("slice", F.col("pair.link_a").alias("a"), F.col("pair.link_b").alias("b"))
    held = saved(held.agg(F.count(F.lit(1)).alias("rows")), "linked-ids")
    counts = saved(held.groupBy("a", "b").agg(F.sum("rows").alias("rows")), "linked-id-counts")
    highest = counts.groupBy("a").agg(F.max("rows").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "rows", (F.col("rows") == F.col("highest")).alias("best"))
    answers = held.select("slice", "a", "b").join(counts, ["a", "b"])

    lists = ("link_a", "link_b", "link_times")
    kept = [f for f in aligned.schema if f.name not in {*lists, "slice", "n_links", "n_best", "count_sum"}]
    sums = [T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")]

    def keys(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
        return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        asked = keys(answers["a"], answers["b"])
        order = np.argsort(asked)
        a, b, times = (rows[name].combine_chunks() for name in lists)
        ends = np.r_[0, np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False))]
        at = order[np.searchsorted(asked, keys(a.flatten(), b.flatten()), sorter=order)]
        times = times.flatten().to_numpy().astype(np.int64)
        columns = {f.name: rows[f.name] for f in kept}
        best, count = answers["best"].to_numpy()[at], answers["rows"].to_numpy()[at]
        for field, values in zip(sums, (times, times * best, times * count)):
            columns[field.name] = pa.array(np.diff(np.r_[0, np.cumsum(values)][ends]), pa.int64())
        return pa.table(columns)

    rows = aligned.select("slice", *[f.name for f in kept], *lists)
    return rows.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add_up, T.StructType([*kept, *sums]))
