"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads stretches of UTF-8 in both directions and gives every byte a probability for
each language; a document's prediction pools those of all its bytes. It is trained in numpy by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import ragged, slices

#: Bytes that the network reads in one go, in training and in prediction.
STRETCH = 48
#: Stretches that it reads side by side in prediction.
LANES = 8192


def _squashed(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: it saturates like tanh for a tenth of the time."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def _gate(x: np.ndarray) -> np.ndarray:
    """Gate openings between 0 and 1, in place."""
    x = _squashed(x)
    x *= 0.5
    x += 0.5
    return x


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


@dataclass
class Direction:
    """A gated recurrent layer; its weights come in the order update, reset and candidate."""

    reads: np.ndarray  # 3 x 256 x size: what each byte adds
    turns: np.ndarray  # 3 x size x size: what the state adds

    @classmethod
    def random(cls, size: int, rng: np.random.Generator) -> Direction:
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(3, 256, size, scale=0.3), draw(3, size, size, scale=size**-0.5))

    def run(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states after each byte, (time, batch, size), for bytes of shape (time, batch)."""
        state = np.zeros((text.shape[1], self.turns.shape[2]), np.float32)
        states = np.empty((len(text), *state.shape), np.float32)
        for t, symbols in enumerate(text):
            update, reset, new = (np.take(read, symbols, axis=0, mode="clip") for read in self.reads)
            update += state @ self.turns[0]
            update = _gate(update)
            reset += state @ self.turns[1]
            reset = _gate(reset)
            new += (reset * state) @ self.turns[2]
            new = _squashed(new)
            if trace is not None:
                trace.append((state, update, reset, new))
            np.subtract(new, state, out=states[t])
            states[t] *= update
            states[t] += state
            state = states[t]
        return states

    def gradients(self, text: np.ndarray, trace: list, outer: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of ``outer``, the loss's slope at each state."""
        reads, turns = np.zeros_like(self.reads), np.zeros_like(self.turns)
        slope = np.zeros_like(outer[0])
        for t in range(len(text) - 1, -1, -1):
            state, update, reset, new = trace[t]
            slope = slope + outer[t]
            at_new = slope * update * (1 - np.abs(new)) ** 2
            at_update = slope * (new - state) * _gate_slope(update)
            back = at_new @ self.turns[2].T
            at_reset = back * state * _gate_slope(reset)
            order = np.argsort(text[t], kind="stable")
            symbols, first = np.unique(text[t][order], return_index=True)
            for k, (seen, at) in enumerate(((state, at_update), (state, at_reset), (reset * state, at_new))):
                turns[k] += seen.T @ at
                reads[k][symbols] += np.add.reduceat(at[order], first, axis=0)
            slope = slope * (1 - update) + back * reset + at_update @ self.turns[0].T + at_reset @ self.turns[1].T
        return [reads, turns]


@dataclass
class Network:
    """Two directions whose states together give each byte its language probabilities."""

    forward: Direction
    backward: Direction
    output: np.ndarray  # 2 x size x languages
    bias: np.ndarray
    languages: list[str]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.forward.reads, self.forward.turns, self.backward.reads, self.backward.turns, self.output, self.bias]

    def positions(self, text: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, tuple]:
        """Log probabilities (time, batch, language) of every byte, and the states behind them."""
        states = self.forward.run(text, traces[0]), self.backward.run(text[::-1], traces[1])[::-1]
        logs = np.empty((*text.shape, len(self.languages)), np.float32)
        for scores, ahead, behind in zip(logs, *states):
            np.matmul(ahead, self.output[0], out=scores)
            scores += behind @ self.output[1]
            scores += self.bias
            total = np.exp(scores) @ np.ones(len(self.bias), np.float32)
            scores -= np.log(total, out=total)[:, None]
        return logs, states

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """For each text the sum of its bytes' log probabilities, by language."""
        lengths = np.array([len(t) for t in texts], np.int64)
        pieces = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        total = np.zeros((len(texts), len(self.languages)))
        flat = np.frombuffer(b"".join(texts), np.uint8)
        within = ragged(np.zeros(len(texts), np.int64), pieces) * STRETCH
        starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + within
        sizes = np.minimum(np.repeat(lengths, pieces) - within, STRETCH)
        for a in range(0, len(starts), LANES):
            at = np.arange(STRETCH)[:, None] + starts[a : a + LANES]
            inside = np.arange(STRETCH)[:, None] < sizes[a : a + LANES]
            logs, _ = self.positions(np.where(inside, flat[np.minimum(at, len(flat) - 1)], 32).astype(np.intp))
            np.add.at(total, owner[a : a + LANES], np.einsum("tbl,tb->bl", logs, inside.astype(np.float32)))
        return total


def trained(texts: list[bytes], labels: list[str], size: int = 8, passes: int = 20, seed: int = 7) -> Network:
    """A network fitted with Adam to label every byte of ``texts`` with the text's language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    draw = (rng.standard_normal((2, size, len(languages))) * 0.1).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    network = Network(Direction.random(size, rng), Direction.random(size, rng), draw, bias, languages)
    text = np.array([np.frombuffer(t.ljust(STRETCH)[:STRETCH], np.uint8) for t in texts]).T.astype(np.intp)
    wanted = (np.array(labels)[:, None] == np.array(languages)).astype(np.float32)
    averages = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    step, rate = 0, 0.02
    for epoch in range(passes):
        order = rng.permutation(text.shape[1])
        for a in range(0, len(order), 256):
            rows = order[a : a + 256]
            batch, traces = text[:, rows], ([], [])
            logs, states = network.positions(batch, traces)
            error = (np.exp(logs) - wanted[rows]) / (len(rows) * STRETCH)
            slopes = network.forward.gradients(batch, traces[0], error @ network.output[0].T)
            slopes += network.backward.gradients(batch[::-1], traces[1], (error @ network.output[1].T)[::-1])
            slopes += [np.array([np.einsum("tbh,tbl->hl", s, error) for s in states]), error.sum(axis=(0, 1))]
            step += 1
            pace = rate * 0.5 * (1 + np.cos(np.pi * epoch / passes))
            for weight, slope, (mean, square) in zip(network.weights, slopes, averages):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def fit(labelled: DataFrame, per_language: int = 500, order_column: str = "doc_id") -> Network | None:
    """Train on one stretch of ``per_language`` documents of each language.

    ``labelled`` has columns ``text`` and ``lang``. The documents and the places of the
    stretches are chosen by hash, so the sample has a fixed size and does not depend on the
    order of rows. Without any labelled text there is no network.
    """
    chosen = F.xxhash64(order_column, "text")
    room = F.greatest(F.length("text") - STRETCH, F.lit(1))
    piece = F.substring(F.col("text"), (F.pmod(chosen, room) + 1).cast("int"), F.lit(STRETCH))
    usable = labelled.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    rows = usable.select("lang", piece.alias("piece"), chosen.alias("chosen")).where(r"piece RLIKE '\\p{L}'")
    # Chosen within groups of input partitions first, so a common language never meets in one task.
    sample = rows.withColumn("part", F.spark_partition_id() % 256)
    for among in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*among).orderBy("chosen", "piece")
        sample = sample.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language).drop("place")
    sample = sorted((r["lang"], r["chosen"], r["piece"]) for r in sample.collect())
    return trained([p.encode() for _, _, p in sample], [lang for lang, _, _ in sample]) if sample else None


def identify(docs: DataFrame, network: Network | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The identifier, ``lang_pred`` and ``score`` of every row of ``docs``.

    Every byte of the text is judged. ``score`` is the predicted language's share when the mean
    log probabilities of all bytes are compared. Null texts and texts without a letter are
    ``und`` with score 0, and so is every text if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_column).alias("id"), F.when(has_letter, F.col(text_column)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or "").encode() for t in part["text"].to_pylist()]
                names, scores = ["und"] * len(texts), [0.0] * len(texts)
                judge = [i for i, t in enumerate(texts) if t] if network else []
                if judge:
                    total = network.pooled([texts[i] for i in judge])
                    mean = total / np.array([[len(texts[i])] for i in judge])
                    share = np.exp(mean - mean.max(axis=1, keepdims=True))
                    share /= share.sum(axis=1, keepdims=True)
                    for i, best, row in zip(judge, total.argmax(axis=1).tolist(), share):
                        names[i], scores[i] = network.languages[best], float(row[best])
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    return rows.mapInArrow(judged, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
