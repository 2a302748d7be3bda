"""A quality classifier: a factorisation machine over a text's words, structure and metadata.

Each feature has a weight and a short vector, and every pair of features adds the product of
their vectors. The sum over all pairs is half the square of a sum less a sum of squares, so a
text costs time in proportion to its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import slices

#: Hashed words; the features after them describe structure and metadata.
BUCKETS = 1 << 16
#: Marks that are counted, as shares of a text's characters.
MARKS = (r"[A-Z]", r"[0-9]", r"[#*$%&|<>{}\\^~=_]", r"[!?]", r"[.,;:]", r"\n")


@dataclass(frozen=True)
class Machine:
    """A fitted machine: the bias, a weight and a vector for each feature, and the statistics' scales."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    spreads: np.ndarray


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts with their values, how many each text has, and its statistics.

    A word's value falls with the words beside it, so that long texts don't outweigh short ones.
    """
    texts = pc.fill_null(texts, "")
    words = pc.split_pattern_regex(pc.utf8_lower(texts), r"[\t-\r ]+")
    offsets = words.offsets.to_numpy().astype(np.int64)
    coded = words.flatten().dictionary_encode()
    buckets = np.array([crc32(w.encode()) % BUCKETS for w in coded.dictionary.to_pylist()], np.int64)
    counts = np.diff(offsets)
    keys = np.repeat(np.arange(len(texts)), counts) * BUCKETS + buckets[coded.indices.to_numpy()]
    keys, times = np.unique(keys, return_counts=True)
    owner, values = keys // BUCKETS, 1 + np.log(times)
    commonest = np.zeros(len(texts))
    np.maximum.at(commonest, owner, times)
    values /= np.sqrt(np.bincount(owner, values**2, len(texts)))[owner]
    distinct = np.bincount(owner, minlength=len(texts))

    chars = pc.utf8_length(texts).to_numpy().astype(float)
    shares = [pc.count_substring_regex(texts, mark).to_numpy() / np.maximum(chars, 1) for mark in MARKS]
    statistics = [np.log1p(chars), np.log1p(chars / np.maximum(counts, 1)), distinct / np.maximum(counts, 1), commonest / np.maximum(counts, 1), *shares]
    for column in metadata:
        known = column.to_numpy(zero_copy_only=False).astype(float)
        statistics += [np.sign(known) * np.log1p(np.abs(known)), np.isnan(known)]
    return keys % BUCKETS, values, distinct, np.stack(statistics, axis=1).astype(float)


def _joined(machine: Machine, words: np.ndarray, values: np.ndarray, counts: np.ndarray, statistics: np.ndarray):
    """All features of all texts, text by text: their numbers, values and the first of each text."""
    # Missing metadata counts as ordinary.
    scaled = np.nan_to_num(np.clip((statistics - machine.means) / machine.spreads, -4, 4))
    ends = np.cumsum(counts)
    at = np.repeat(ends, scaled.shape[1])
    features = np.insert(words, at, np.tile(BUCKETS + np.arange(scaled.shape[1]), len(counts)))
    return features, np.insert(values, at, scaled.ravel()), ends - counts + np.arange(len(counts)) * scaled.shape[1]


def _raw(machine: Machine, features: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum for each text, with the vectors' sums and the scaled vectors behind it."""
    parts = machine.vectors[features] * values[:, None]
    sums = np.add.reduceat(parts, first)
    pairs = (sums**2).sum(axis=1) - np.add.reduceat((parts**2).sum(axis=1), first)
    return machine.bias + np.add.reduceat(machine.weights[features] * values, first) + pairs / 2, sums, parts


def probability(machine: Machine, *described: np.ndarray) -> np.ndarray:
    """The probability of a good text, from what ``features`` returns."""
    if not len(described[2]):
        return np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(_raw(machine, *_joined(machine, *described))[0], -30, 30)))


def trained(words: list[np.ndarray], values: list[np.ndarray], statistics: np.ndarray, good: np.ndarray,
            rank: int = 8, passes: int = 8, batch: int = 64, rate: float = 0.05, decay: float = 1e-4, seed: int = 0) -> Machine:
    """Fit a machine to labelled texts by adaptive gradient steps on the logistic loss."""
    rng = np.random.default_rng(seed)
    size = BUCKETS + statistics.shape[1]
    seen = np.zeros((size, 1))
    seen[np.concatenate([*words, np.arange(BUCKETS, size)])] = 1
    # Words that were never seen have no part in a score.
    vectors = rng.normal(0, 0.05, (size, rank)) * seen
    share = np.clip(good.mean(), 0.01, 0.99)
    parameters = np.column_stack((np.zeros(size), vectors))
    known = np.ma.masked_invalid(statistics)
    # The weights and vectors are views that follow the parameters.
    machine = Machine(float(np.log(share / (1 - share))), parameters[:, 0], parameters[:, 1:], known.mean(axis=0).filled(0), known.std(axis=0).filled(0) + 1e-3)
    steps = np.full_like(parameters, 1e-6)
    for _ in range(passes):
        order = rng.permutation(len(good))
        for rows in np.split(order, range(batch, len(order), batch)):
            counts = np.array([len(words[r]) for r in rows])
            found, x, first = _joined(machine, np.concatenate([words[r] for r in rows]), np.concatenate([values[r] for r in rows]), counts, statistics[rows])
            raw, sums, parts = _raw(machine, found, x, first)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[rows]) / len(rows)
            owner = np.repeat(np.arange(len(rows)), np.diff(np.append(first, len(found))))
            slopes = np.column_stack((np.ones(len(found)), sums[owner] - parts)) * (error[owner] * x)[:, None]
            touched, place = np.unique(found, return_inverse=True)
            slope = np.stack([np.bincount(place, s, len(touched)) for s in slopes.T], axis=1) + decay * parameters[touched]
            steps[touched] += slope**2
            parameters[touched] -= rate * slope / np.sqrt(steps[touched])
    return machine


def _described(docs: DataFrame, extra: list[str], text_column: str, metadata: tuple[str, ...]) -> DataFrame:
    return docs.select(*extra, F.col(text_column).alias("text"), *(F.col(c).cast("double").alias(f"metadata_{i}") for i, c in enumerate(metadata)))


def _metadata(part: pa.RecordBatch) -> list[pa.Array]:
    return [part[name] for name in part.schema.names if name.startswith("metadata_")]


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text",
        metadata: tuple[str, ...] = (), rows: int = 8192) -> Machine:
    """A machine that tells texts labelled 1 from those labelled 0.

    It learns from ``rows`` labelled texts at most, chosen by a hash of their ids from all that
    have a label; with fewer, it learns from all. ``metadata`` names numeric columns.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    chosen = known.groupBy(id_column).agg(F.max(label_column).alias("good")).orderBy(F.xxhash64(id_column), id_column).limit(rows)
    # At most ``rows`` ids.
    texts = _described(docs.join(F.broadcast(chosen), id_column), ["good"], text_column, metadata)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, values, counts, statistics = features(part["text"], _metadata(part))
                at = np.cumsum(counts)[:-1]
                columns = [[x.tobytes() for x in np.split(words.astype(np.uint16), at)], [x.tobytes() for x in np.split(values.astype(np.float32), at)], [x.tobytes() for x in statistics]]
                yield pa.RecordBatch.from_arrays([part["good"], *(pa.array(c, pa.binary()) for c in columns)], ["good", "words", "weights", "statistics"])

    sample = texts.mapInArrow(described, "good int, words binary, weights binary, statistics binary").toArrow()
    if not sample.num_rows:
        raise ValueError("no text has a label to learn from")
    # The order of the rows must not depend on the cluster.
    sample = sorted(sample.to_pylist(), key=lambda r: (r["statistics"], r["words"], r["good"]))
    return trained(
        [np.frombuffer(r["words"], np.uint16).astype(np.int64) for r in sample], [np.frombuffer(r["weights"], np.float32).astype(float) for r in sample],
        np.array([np.frombuffer(r["statistics"]) for r in sample]), np.array([r["good"] for r in sample], float),
    )


def score(docs: DataFrame, machine: Machine, id_column: str = "doc_id", text_column: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """Each row's id and ``score``, the probability that its text is good.

    Null texts count as empty, which have a score as well. ``metadata`` is as in ``fit``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    rows = _described(docs, [F.col(id_column).alias("id")], text_column, metadata)
    kind = rows.schema["id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = probability(shared.value, *features(part["text"], _metadata(part)))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found)], ["id", "score"])

    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)
