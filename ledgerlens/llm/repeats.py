"""Passages that occur more than once, found exactly in texts of any number and length.

Every string of the wanted length has an anchor: its part of ``anchor`` bytes with the lowest
hash. Neighbouring strings that share an anchor form a stretch of text, and equal strings have
equal anchors. So only stretches whose anchor occurs again are looked at, together and apart
from all others, by the Burrows-Wheeler search of ``bwt``. Equal stretches are searched once,
with their number. Where very many different stretches share an anchor, they are dealt out anew
by longer anchors, down to the strings themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.bwt import BLOCK_BYTES, repeated_starts
from ledgerlens.llm.frames import slices, staged, with_totals, without

#: String starts that are hashed in one go; a position among them takes the low bits of a key.
_CHUNK, _LOW = 1 << 16, np.uint64((1 << 17) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_RESULT = ["remaining", "clean_text", "n_bytes", "n_removed", "n_spans"]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


class Anchors:
    """Cuts texts into stretches of strings of ``length`` bytes with a common anchor."""

    def __init__(self, length: int, anchor: int) -> None:
        self.length, self.anchor = length, anchor
        room = _CHUNK + length
        self.powers = _powers(_FACTOR, room)
        self.inverse = _powers(pow(_FACTOR, -1, 1 << 64), room)

    def stretches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, size and anchor hash of each stretch of ``text``."""
        symbols = np.frombuffer(text, np.uint8)
        for begin in range(0, len(text) - self.length + 1, _CHUNK):
            part = symbols[begin : begin + _CHUNK + self.length - 1].astype(np.uint64)
            part += np.uint64(1)
            part *= self.powers[: len(part)]
            sums = np.append(np.uint64(0), np.cumsum(part))
            keys = sums[self.anchor :] - sums[: -self.anchor]
            keys *= self.inverse[: len(keys)]
            keys ^= keys >> np.uint64(33)
            keys *= np.uint64(0xFF51AFD7ED558CCD)
            keys ^= keys >> np.uint64(33)
            # The leftmost of equal anchors wins, so equal strings never share a stretch.
            packed = (keys & ~_LOW) | np.arange(len(keys), dtype=np.uint64)
            lowest = _lowest(packed, self.length - self.anchor + 1)
            first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
            hashes = keys[(lowest[first] & _LOW).astype(np.int64)].view(np.int64)
            sizes = np.diff(np.append(first, len(lowest))) + self.length - 1
            yield from zip((first + begin).tolist(), sizes.tolist(), hashes.tolist())


def _cut(length: int, anchor: int):
    """A function from rows (doc, body, text, copies) to their stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length, anchor)
        for batch in batches:
            for part in slices(batch, "text", 1 << 23):
                rows, counts = [], []
                for text in part["text"].to_pylist():
                    before = len(rows)
                    if len(text) >= length:
                        rows += [(s, n, a, xxh3_64_intdigest(text[s : s + n])) for s, n, a in anchors.stretches(text)]
                    counts.append(len(rows) - before)
                if rows:
                    owner = np.repeat(np.arange(len(counts)), counts)
                    start, size, key, digest = zip(*rows)
                    columns = [pa.array(start, pa.int64()), pa.array(size, pa.int32()), pa.array(key, pa.int64())]
                    columns.append(pa.array(np.array(digest, np.uint64).view(np.int64)))
                    owned = [part[name].take(pa.array(owner)) for name in ("doc", "body", "copies")]
                    yield pa.RecordBatch.from_arrays([*owned, *columns], ["doc", "body", "copies", "start", "size", "anchor", "digest"])

    return cut


def _searched(length: int):
    """A function from stretches, sorted by anchor, to the runs of repeated strings in them."""

    def found(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        _, _, copies, texts = zip(*rows)
        result = []
        for (anchor, digest, _, _), repeated in zip(rows, repeated_starts(list(texts), list(copies), length)):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated.astype(np.int8), [0]))))
            result += [(anchor, digest, a, b + length - 1) for a, b in edges.reshape(-1, 2).tolist()]
        if result:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*result)], ["anchor", "digest", "from", "to"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, block_bytes, group, group_bytes = [], 0, [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if group and group[0][0] != row[0]:
                    if block and block_bytes + group_bytes > BLOCK_BYTES:
                        yield from found(block)
                        block, block_bytes = [], 0
                    block, block_bytes = block + group, block_bytes + group_bytes
                    group, group_bytes = [], 0
                if not group or group[-1][1] != row[1]:
                    group.append(row)
                    group_bytes += len(row[3]) + 1
        for rows in (block, group):
            if rows:
                yield from found(rows)

    return search


def repeated_spans(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """The byte ranges of ``texts`` that repeated strings of ``length`` bytes cover.

    ``texts`` has a key of two numbers (``doc`` and ``body``), ``text`` (binary) and ``copies``,
    the number of times that the text counts. Returns the key and ``from`` and ``to`` of runs of
    repeated strings; the runs of one text may overlap.
    """
    cut = staged(texts.mapInArrow(_cut(length, anchor), "doc long, body long, copies long, start long, size int, anchor long, digest long"))
    sample = F.min(F.struct("doc", "body", "start", "size")).alias("sample")
    kinds = cut.groupBy("anchor", "digest").agg(F.sum("copies").alias("copies"), sample)
    shared = kinds.groupBy("anchor").agg(F.sum("copies").alias("total"), F.sum(F.col("sample.size") + 1).alias("bytes")).where("total > 1")
    kinds = with_totals(kinds, shared, ["anchor"]).select("anchor", "digest", "copies", "bytes", "sample.*")
    text = F.expr("substring(text, CAST(start AS INT) + 1, size)").alias("text")
    # Written once, so that the texts are shuffled once for small and large groups together.
    kinds = staged(texts.drop("copies").join(kinds, ["doc", "body"]).select("anchor", "digest", "copies", text, "bytes"))
    small = kinds.where(F.col("bytes") <= BLOCK_BYTES).drop("bytes").repartition("anchor").sortWithinPartitions("anchor", "digest")
    found = small.mapInArrow(_searched(length), "anchor long, digest long, from long, to long")
    large = kinds.where(F.col("bytes") > BLOCK_BYTES).drop("bytes")
    if not large.isEmpty():
        again = large.withColumnsRenamed({"anchor": "doc", "digest": "body"})
        deeper = repeated_spans(again, length, (anchor + length + 1) // 2)
        found = found.union(deeper.select("doc", "body", "from", "to"))
    places = cut.select("doc", "body", "start", "anchor", "digest").join(found, ["anchor", "digest"])
    return places.select("doc", "body", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))


def without_repeats(docs: DataFrame, length: int = 400, anchor: int = 128, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the bytes that repeated strings cover.

    A byte is removed if a string of ``length`` bytes (UTF-8) covers it that also starts
    elsewhere, in the same text or another; strings may overlap and are judged on the input.
    Null texts count as empty. Adds ``remaining`` (the bytes left), ``clean_text`` (these as
    text, without characters that lost a part), ``n_bytes``, ``n_removed`` and ``n_spans`` (the
    removed runs), in place of columns with their names.
    """
    docs = without(docs, _RESULT, id_column, text_column)
    key = {"doc": F.xxhash64(id_column), "body": F.xxhash64(text_column)}
    plain = F.coalesce(text_column, F.lit("")).cast("binary")
    texts = docs.select(*(c.alias(n) for n, c in key.items()), plain.alias("text"), F.lit(1).cast("long").alias("copies"))
    spans = repeated_spans(texts, length, anchor)
    # Bounded by the text: a span for each of its stretches at most.
    spans = spans.groupBy("doc", "body").agg(F.sort_array(F.collect_set(F.array("from", "to"))).alias("spans"))

    @F.pandas_udf("remaining binary, clean_text string, n_bytes long, n_removed long, n_spans long")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, removed in zip(texts, spans):
            parts, end, runs = [], 0, 0
            for a, b in removed if removed is not None else ():
                if a > end or not runs:
                    parts.append(text[end:a])
                    runs += 1
                end = max(end, int(b))
            parts.append(text[end:])
            left = b"".join(parts)
            rows.append((left, left.decode(errors="ignore"), len(text), len(text) - len(left), runs))
        return pd.DataFrame(rows, columns=_RESULT)

    rows = docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in key.items())).join(spans, ["doc", "body"], "left")
    text = F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary")
    return rows.select("row", kept(text, "spans").alias("kept")).select("row.*", "kept.*")
