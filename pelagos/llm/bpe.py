"""Byte-level byte-pair encoding by a traversal of the trie of distinct words.

The encoding of a word ends in one particular token, and so does that of each
of its prefixes. The last token of a prefix follows from those of the shorter
prefixes alone: it is the one token that ends there and that byte-pair merging
leaves apart from the last token before it. Visiting the distinct words of a
batch in sorted order walks their trie depth first, so the states of a prefix
that many words share are computed once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pelagos.llm.tables import arrow_columns, slices

#: How byte-level vocabularies split text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenBytes:
    """What the ids of a vocabulary in the ``tokenizers`` library's JSON form
    stand for; all that decoding needs."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = byte_letters()
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


class BytePairs(TokenBytes):
    """A vocabulary for encoding and decoding."""

    #: About how many bytes a worker may spend on remembered words, and as many on remembered pairs.
    REMEMBERED = 50_000_000

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        spec = json.loads(definition)
        text = {token: self.bytes[i] for token, i in spec["model"]["vocab"].items()}
        self.ids = {text[token]: i for token, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(text[a], text[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # All ends of tokens, so that a search to the left stops when no token can end like that.
        self.endings = dict.fromkeys((token[i:] for token in self.ids for i in range(len(token))), -1) | self.ids
        self.pieces = regex.compile(PIECES)
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # words by number; their tokens lie one after the other
        self.tokens, self.ends = array("i"), array("q", [0])
        self.held = 0

    def merged(self, word: bytes) -> list[bytes]:
        """Byte-pair merging by its definition; used for pairs of tokens."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are. With -1
        as ``left``: whether it makes the token ``right`` at all."""
        found = self.apart.get((left, right))
        if found is None:
            if 200 * len(self.apart) > self.REMEMBERED:  # two numbers, their pair and its place
                self.apart.clear()
            pair = [self.bytes[i] for i in (left, right) if i >= 0]
            found = self.apart[left, right] = self.merged(b"".join(pair)) == pair
        return found

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Encodings of distinct words, in sorted order."""
        endings, apart = self.endings, self.apart
        last: list[int] = []  # for each prefix on the path from the root: the last token of its encoding
        sizes: list[int] = []
        before = b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared:], sizes[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    token = endings.get(word[start:end])
                    if token is None:
                        raise ValueError(f"the vocabulary can't spell {word!r}")
                    if token >= 0:
                        left = last[start - 1] if start else -1
                        fits = apart.get((left, token))
                        if fits or fits is None and self.stay_apart(left, token):
                            last.append(token)
                            sizes.append(end - start)
                            break
            before, end, tokens = word, len(word), []
            while end:
                tokens.append(last[end - 1])
                end -= sizes[end - 1]
            tokens.reverse()
            yield word, tokens

    def _learn(self, words: set[str]) -> None:
        spelled = {word.encode(): word for word in words if word not in self.special}
        encoded = ((spelled[word], tokens) for word, tokens in self.encode_words(spelled))
        for word, tokens in chain(encoded, ((t, [self.special[t]]) for t in words & self.special.keys())):
            self.known[word] = len(self.known)
            self.tokens.extend(tokens)
            self.ends.append(len(self.tokens))
            self.held += 160 + len(word) + 4 * len(tokens)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and how many each text has.
        Null is encoded like an empty text."""
        split = [self._split(t or "") for t in texts]
        if self.held > self.REMEMBERED:
            self._forget()
        self._learn(set().union(*split).difference(self.known))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        tokens, ends = np.array(self.tokens, np.int32), np.array(self.ends)
        sizes = np.diff(ends)[words]
        after = np.cumsum(sizes)
        ids = tokens[np.repeat(ends[words] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        return ids, np.diff(np.r_[0, after][np.cumsum([0, *map(len, split)])])

    def _split(self, text: str) -> list[str]:
        if self.special_parts is None or not self.special_parts.search(text):
            return self.pieces.findall(text)
        parts = self.special_parts.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.pieces.findall(part))]


_LOADED: dict[tuple[type, str], TokenBytes] = {}


def _vocabulary(definition: str, kind: type = BytePairs) -> TokenBytes:
    if (kind, definition) not in _LOADED:
        _LOADED[kind, definition] = kind(definition)
    return _LOADED[kind, definition]


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content, by default ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names. Read on the driver, so executors need
    no such file; its size is that of the vocabulary."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Appends the token ids of every whole text, as ``array<int>``.

    Null and empty texts have no tokens. The names of special tokens in a text
    become those tokens. An input column named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(shared.value)
        for batch in batches:
            for part in slices(batch, text, 1_000_000):
                ids, sizes = pairs.encode(part.column(text).to_pylist())
                ends = np.cumsum(np.r_[0, sizes], dtype=np.int32)
                yield arrow_columns(part, {into: pa.ListArray.from_arrays(ends, ids)})

    fields = [f for f in docs.schema.fields if f.name.lower() != into.lower()]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Appends the text that token ids stand for; null ids give null."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _vocabulary(shared.value, TokenBytes)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [None if not row.is_valid else table.decode(row.values.to_numpy(zero_copy_only=False).tolist()) for row in part.column(ids)]
                yield arrow_columns(part, {into: pa.array(texts, pa.string())})

    fields = [f for f in tokens.schema.fields if f.name.lower() != into.lower()]
    return tokens.mapInArrow(run, T.StructType([*fields, T.StructField(into, T.StringType())]))
