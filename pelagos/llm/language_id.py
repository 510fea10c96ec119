"""Language identification by a bidirectional gated recurrent network.

The network reads the bytes of running text in both directions, across word
borders, and gives every position a probability for each language. A
document's probabilities are the means over all its positions. Long texts are
read in overlapping stretches, so that every position has read text on both
sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pelagos.llm.tables import slices

#: Bytes of a stretch, and how many at each of its inner ends only serve as
#: context: the neighbouring stretch judges them.
STRETCH, CONTEXT = 512, 24
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * x.dtype.type(0.5))
    x += 1
    x *= x.dtype.type(0.5)
    return x


class Reader:
    """One direction: a gated recurrent unit over bytes. ``inputs`` holds what
    each byte adds to the two gates and to the proposed state."""

    def __init__(self, hidden: int, draw: np.random.Generator) -> None:
        self.hidden = hidden
        self.inputs = (draw.normal(size=(256, 3 * hidden)) * 0.3).astype(np.float32)
        self.recurrent = (draw.normal(size=(hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32)

    def read(self, texts: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each byte of equally long texts, as (positions, texts,
        hidden). ``steps`` takes up what ``learn`` needs."""
        n, kind = self.hidden, self.inputs.dtype
        h, states = np.zeros((len(texts), n), kind), np.empty((texts.shape[1], len(texts), n), kind)
        for t, byte in enumerate(np.ascontiguousarray(texts.T)):
            x, u = self.inputs.take(byte, axis=0), h @ self.recurrent
            gates = _sigmoid(x[:, :2 * n] + u[:, :2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + reset * u[:, 2 * n:])
            if steps is not None:
                steps.append((byte, h, keep, reset, new, u[:, 2 * n:]))
            h = states[t] = new + keep * (h - new)
        return states

    def learn(self, steps: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``recurrent`` by backpropagation through
        time, from those of the states."""
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        later, added = np.zeros_like(error[0]), []
        for (byte, before, keep, reset, new, proposed), own in zip(reversed(steps), error[::-1]):
            d = own + later
            d_new = d * (1 - keep) * (1 - new ** 2)
            d_keep = d * (before - new) * keep * (1 - keep)
            d_reset = d_new * proposed * reset * (1 - reset)
            added.append(np.hstack([d_keep, d_reset, d_new]))
            d_u = np.hstack([d_keep, d_reset, d_new * reset])
            recurrent += before.T @ d_u
            later = d * keep + d_u @ self.recurrent.T
        read = np.concatenate([step[0] for step in reversed(steps)])
        order = np.argsort(read, kind="stable")
        seen, first = np.unique(read[order], return_index=True)
        inputs[seen] = np.add.reduceat(np.concatenate(added)[order], first)
        return inputs, recurrent


@dataclass
class Network:
    languages: list[str]
    forward: Reader
    backward: Reader
    output: np.ndarray  # one row for each state of both readers, then the bias

    def weights(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.recurrent, self.backward.inputs, self.backward.recurrent, self.output]

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        n = self.forward.hidden
        scores = ahead @ self.output[:n] + back @ self.output[n:-1] + self.output[-1]
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True)

    def label(self, texts: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at each position of equally long
        texts, as (positions, texts, languages)."""
        return self._label(self.forward.read(texts), self.backward.read(texts[:, ::-1])[::-1])

    def gradients(self, texts: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean loss over all positions, and its gradient for each of ``weights``."""
        a, b, n = [], [], self.forward.hidden
        ahead, back = self.forward.read(texts, a), self.backward.read(texts[:, ::-1], b)[::-1]
        error, at = self._label(ahead, back), np.arange(len(texts))
        loss = -np.log(error[:, at, language]).mean()
        error[:, at, language] -= 1
        error /= texts.size
        flat = error.reshape(-1, error.shape[2])
        output = np.vstack([ahead.reshape(-1, n).T @ flat, back.reshape(-1, n).T @ flat, flat.sum(axis=0)])
        below = error @ self.output[:-1].T
        return loss, [*self.forward.learn(a, below[:, :, :n]), *self.backward.learn(b, below[::-1, :, n:]), output]

    def judge(self, texts: list[bytes], at_once: int = 1024) -> np.ndarray:
        """Each text's mean probabilities over all its positions; zeros for an
        empty text, and no columns if no language is known."""
        by_size: dict[int, list[tuple[int, bytes, int, int]]] = {}
        for i, text in enumerate(texts if self.languages else ()):
            for start, first, last in stretches(len(text)):
                piece = text[start:start + STRETCH]
                size = -(-len(piece) // 64) * 64  # short texts end in spaces, which aren't judged
                by_size.setdefault(size, []).append((i, piece.ljust(size), first - start, last - start))
        sums = np.zeros((len(texts), len(self.languages)))
        for size, found in by_size.items():
            place = np.arange(size)[:, None]
            for at in range(0, len(found), at_once):
                owner, pieces, first, last = zip(*found[at:at + at_once])
                labels = self.label(np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, size))
                labels *= ((place >= first) & (place < last))[:, :, None]
                np.add.at(sums, list(owner), labels.sum(axis=0))
        return sums / np.maximum(1, [len(t) for t in texts])[:, None]


def stretches(size: int) -> Iterator[tuple[int, int, int]]:
    """Where to start reading a text of ``size`` bytes, and the first and last
    (exclusive) position judged there. Every position is judged once."""
    step, first = STRETCH - 2 * CONTEXT, 0
    for start in range(0, max(size - 2 * CONTEXT, min(size, 1)), step):
        last = size if start + STRETCH >= size else start + STRETCH - CONTEXT
        yield max(0, min(start, size - STRETCH)), first, last
        first = last


def train_network(excerpts: list[tuple[str, str]], hidden: int = 8, length: int = 64, rounds: int = 300, batch: int = 256, seed: int = 0) -> Network:
    """Learns from (text, language) pairs, in runs of ``length`` bytes that
    start anywhere in the texts. Every language is drawn equally often,
    however much text it has."""
    draw = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in excerpts})
    net = Network(languages, Reader(hidden, draw), Reader(hidden, draw), np.zeros((2 * hidden + 1, len(languages)), np.float32))
    joined = [b" ".join(text.encode("utf-8", "replace") for text, own in excerpts if own == lang) for lang in languages]
    texts = [np.frombuffer(text.ljust(length + 1), np.uint8) for text in joined]
    if not texts:
        return net
    weights = net.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        language = draw.integers(0, len(texts), batch)
        x = np.stack([texts[i][at:at + length] for i in language for at in [draw.integers(0, len(texts[i]) - length)]])
        rate = 0.01 * (1 - step / (rounds + 1))
        for w, g, m, s in zip(weights, net.gradients(x, language)[1], mean, square):  # Adam
            m += 0.1 * (g - m)
            s += 0.001 * (g ** 2 - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 300, excerpts: int = 8, length: int = 256) -> Network:
    """Learns from a sample of about ``texts_per_language`` different texts of
    each non-null language of ``docs``, by ``excerpts`` places of ``length``
    characters spread over each. The sample depends on the texts alone."""
    known = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return train_network([])
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(texts_per_language / n)) for name, n in sorted(counts.items())])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    places = F.transform(F.sequence(F.lit(0), F.lit(excerpts - 1)),
                         lambda i: F.substr("text", (i * F.length("text") / excerpts).cast("int") + 1, F.lit(length)))
    sample = known.filter(drawn < share).select("lang", drawn.alias("drawn"), F.array_join(places, " ").alias("text")).distinct()
    rows = sample.orderBy("drawn", "lang", "text").limit(3 * texts_per_language * len(counts)).collect()
    return train_network(sorted((r["text"], r["lang"]) for r in rows))


def identify(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``lang_pred`` and ``score``, the language's mean
    probability over the text. Texts that are null or hold no letter, and all
    texts if the network knows no language, are ``und`` with score 0.

    Input columns named like a result (in any case) are replaced; no row is
    dropped or merged."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [f for f in docs.schema.fields if f.name.lower() not in (text.lower(), "lang_pred", "score")]
    # Columns go by number meanwhile, so that no name can clash.
    numbered = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(kept)]
    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    flat = docs.select(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)],
                       F.when(has_letter, F.col(f"`{text}`")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = pa.array([*net.languages, UNDETERMINED], pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or "").encode("utf-8", "replace") for t in part.column("text").to_pylist()]
                found = np.column_stack([net.judge(texts), np.zeros(len(texts))])
                best = np.where(found.any(axis=1), found.argmax(axis=1), len(net.languages))
                score = np.minimum(1, found[np.arange(len(texts)), best])
                columns = [*part.drop_columns(["text"]).columns, names.take(pa.array(best)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in result.fields])

    result = T.StructType([*numbered, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return flat.mapInArrow(run, result).toDF(*[f.name for f in kept], "lang_pred", "score")
