"""Near duplicates by SimHash fingerprints, linked through covering bit masks.

The masks come from a Hadamard-like family: every bit position gets a random non-zero code of
radius + 1 bits, and each non-zero vector gives the mask of the positions whose code is odd on
it. Up to ``radius`` codes always leave a vector that is even on all of them, so two
fingerprints within the radius agree on at least one whole mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.components import components
from ledgerlens.llm.frames import staged, with_totals

#: Fingerprints of one bucket that are compared with one another; larger ones are dealt out anew.
BUCKET = 2048
_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: pd.Series, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of every text over its shingles of ``shingle`` words."""
    hashes, counts = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        if len(words) < shingle:
            found = [b" ".join(words)] if words else []
        else:
            found = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        count = max(len(words) - shingle + 1, min(len(words), 1))
        hashes.append(np.fromiter(map(xxh64_intdigest, found, repeat(42)), np.uint64, count))
        counts.append(count)
    flat, counts = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.array(counts, np.int64)
    ones = np.zeros((len(counts), 64), np.int64)
    if len(flat):
        # Runs of up to 255 hashes of one text: their bits are summed in the eight bytes of a word.
        pieces = -(-counts // 255)
        owner = np.repeat(np.arange(len(counts)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * within
        heads = np.flatnonzero(pieces)
        runs = np.append(0, np.cumsum(pieces))[heads]
        for bit in range(8):
            lanes = np.add.reduceat((flat >> np.uint64(bit)) & _LANES, starts)
            ones[heads, bit::8] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), runs)
    chosen = 2 * ones > counts[:, None]
    return np.packbits(chosen, axis=1, bitorder="little").view("<u8").ravel()


def masks(radius: int, seed: int) -> list[int]:
    """Masks such that any 64-bit numbers with at most ``radius`` differing bits agree on one."""
    codes = np.random.default_rng(seed).integers(1, 1 << (radius + 1), 64)
    odd = lambda vector: [bin(vector & int(code)).count("1") % 2 for code in codes]
    return [sum(bit << i for i, bit in enumerate(odd(v))) for v in range(1, 1 << (radius + 1))]


def _linked(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``values`` which chains of steps within ``radius`` bits connect."""
    near = np.empty((len(values), len(values)), bool)
    for row, value in zip(near, values):
        row[:] = np.bitwise_count(values ^ value) <= radius
    label = np.arange(len(values), dtype=np.int32)
    while True:
        new = np.fromiter((label[row].min() for row in near), np.int32, len(values))
        new = new[new]
        if (new == label).all():
            break
        label = new
    joined = np.flatnonzero(label != np.arange(len(values)))
    return values[joined], values[label[joined]]


def _links(radius: int):
    """A function from bucket rows (table, key, fingerprint), sorted by bucket, to links."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            ends = [0, *edges.tolist(), rows.shape[1]]
            values = rows[2].view(np.uint64)
            # Most buckets hold two values; these are compared all at once.
            twos = np.array([a for a, b in zip(ends, ends[1:]) if b - a == 2], np.int64)
            twos = twos[np.bitwise_count(values[twos] ^ values[twos + 1]) <= radius]
            pairs = [_linked(values[a:b], radius) for a, b in zip(ends, ends[1:]) if b - a > 2]
            pairs.append((values[twos], values[twos + 1]))
            if sum(len(a) for a, _ in pairs):
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]).astype(np.int64)
            rows = np.concatenate((rest, rows), axis=1)
            last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield from found(rows[:, :cut])
            rest = rows[:, cut:]
        if rest.shape[1]:
            yield from found(rest)

    return linked


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a`` > ``b`` that connect the distinct ``fingerprint`` values within ``radius`` bits.

    Buckets of equal masked values are compared in one task each. A bucket with more than
    ``BUCKET`` values is dealt out by a further family of masks, which keeps the guarantee,
    until its values agree in so many bits that it is small. Values come back only as links to
    the smallest value of their part of a bucket, never as all pairs.
    """
    found, rows, seed = None, values.select(F.lit(0).alias("table"), F.lit(0).cast("long").alias("key"), "fingerprint"), 0
    while True:
        # The key keeps the bits that earlier masks fixed, through their hash.
        family = masks(radius, seed)
        keys = [F.xxhash64("table", "key", F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) * (m >> 63)))) for m in family]
        rows = rows.select(F.posexplode(F.array(*keys)).alias("table", "key"), "fingerprint")
        sizes = rows.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
        rows = staged(with_totals(rows, sizes, ["table", "key"]))
        buckets = rows.where(F.col("size") <= BUCKET).drop("size").repartition("table", "key")
        links = buckets.sortWithinPartitions("table", "key").mapInArrow(_links(radius), "a long, b long")
        found = links if found is None else found.union(links)
        rows, seed = rows.where(F.col("size") > BUCKET).drop("size"), seed + 1
        if rows.isEmpty():
            # Written, as the search for components reads the links several times.
            return staged(found.distinct())


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The identifier, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``fingerprint`` is the SimHash (16 hex digits) over shingles of ``shingle`` words, split at
    ASCII white space with A-Z in lower case. A text with fewer words is one shingle, and null
    or empty texts have fingerprint zero. Documents whose fingerprints differ in at most
    ``radius`` bits are linked; ``component_id`` is the smallest identifier reachable over
    links. Equal fingerprints are compared once, however many documents carry them.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts, shingle).view(np.int64))

    # Written once: the fingerprints are read for the classes and again for the rows.
    rows = staged(docs.select(id_column, hashed(text_column).alias("fingerprint")))
    classes = rows.groupBy("fingerprint").agg(F.min(id_column).alias("smallest"))
    reached = components(near_links(classes, radius)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    classes = classes.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = classes.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = with_totals(classes, lowest, ["root"]).select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(classes, "fingerprint").select(id_column, digits.alias("fingerprint"), "component_id")
