"""Packing of documents into full sequences by fitted length patterns.

A pattern is a few piece lengths that fill one sequence. Non-negative least squares fits how
often each pattern is used to the histogram of piece lengths; rounded down, these repeats use
up most pieces, and best fit packs the lengths that are left. All of this works on counts of
lengths, so its cost depends on the sequence length and not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import Vocabulary
from ledgerlens.llm.frames import slices, staged

_PIECES = "piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, vocabulary: str, room: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text, ended by id 0, cut into pieces of at most ``room`` ids.

    Only documents longer than ``room`` are cut: their first piece takes what does not fill a
    sequence. A null text counts as empty and gives one piece with the id 0 alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = shared.value.encode(part["text"])
                found, owner = [], []
                for row, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    whole = np.append(ids[a:b], np.uint32(0))
                    edges = [0, *range(len(whole) % room or room, len(whole) + 1, room)]
                    if edges[-1] < len(whole):
                        edges.append(len(whole))
                    for k, (x, y) in enumerate(zip(edges, edges[1:])):
                        found.append((k, x, y - x, zlib.crc32(whole[x:y].tobytes())))
                        owner.append(row)
                columns = [part["id"].take(pa.array(owner, pa.int64()))]
                columns += [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"id {kind}, {_PIECES}").withColumnRenamed("id", id_column)


def patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to four lengths (0: none) that add up to the sequence length.

    ``counts[n]`` is the number of pieces of length n. All pairs are listed. Patterns of three
    and four take their smaller members from an even grid over the pieces' sizes.
    """
    room = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < room)]
    if not len(present):
        return np.zeros((0, 4), np.int64)
    share = np.cumsum(counts[present])
    grid = lambda n: np.unique(present[np.searchsorted(share, np.linspace(0, share[-1], n, endpoint=False), "right")])
    none = np.zeros(1, np.int64)
    found = []
    for second, third in ((none, none), (grid(48), none), (grid(16), grid(16))):
        a, b, c = (x.ravel() for x in np.meshgrid(present, second, third, indexing="ij"))
        found.append(np.stack((room - a - b - c, a, b, c), axis=1))
    found = np.concatenate(found)
    found = found[(found[:, 0] > 0)]
    found = np.unique(np.sort(found[counts[found[:, 0]] > 0], axis=1)[:, ::-1], axis=0)
    return found


def fitted(found: np.ndarray, counts: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``counts``.

    Accelerated projected gradient steps on the squared difference; the matrix of patterns is
    never built, since each row names its few lengths.
    """
    used = found > 0
    target = np.where(np.arange(len(counts)) > 0, counts, 0).astype(float)
    target[-1] = 0
    made = lambda x: np.bincount(found.ravel(), (x[:, None] * used).ravel(), len(counts))
    pull = lambda residual: (residual[found] * used).sum(axis=1)
    # The largest eigenvalue of the normal matrix bounds the step.
    vector = np.ones(len(found))
    for _ in range(20):
        vector = pull(made(vector))
        norm = np.linalg.norm(vector)
        vector /= norm
    x = y = np.zeros(len(found))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(y + pull(target - made(y)) / (1.05 * norm), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences that hold all pieces: (lengths, how many sequences are filled like this)."""
    left = counts.astype(np.int64).copy()
    room = len(counts) - 1
    result = [([room], int(left[room]))] if left[room] else []
    left[room] = left[0] = 0
    found = patterns(left)
    if len(found):
        repeats = fitted(found, left)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 0.5:
                break
            lengths = [int(n) for n in found[k] if n]
            need = {n: lengths.count(n) for n in lengths}
            times = min(int(np.floor(repeats[k] + 0.5)), *(int(left[n]) // m for n, m in need.items()))
            if times > 0:
                for n, m in need.items():
                    left[n] -= m * times
                result.append((lengths, times))
    # Best fit on what is left: the longest piece, then always the longest that still fits.
    while left.any():
        rest, lengths, taken = room, [], left.copy()
        while len(fits := np.flatnonzero(taken[: rest + 1])):
            n = int(fits[-1])
            lengths.append(n)
            taken[n] -= 1
            rest -= n
        need = {n: lengths.count(n) for n in lengths}
        times = min(int(left[n]) // m for n, m in need.items())
        for n, m in need.items():
            left[n] -= m * times
        result.append((lengths, times))
    return result


def pack(cut: DataFrame, room: int, id_column: str = "doc_id") -> DataFrame:
    """``cut``, as ``pieces`` returns it, with each piece's ``sequence_id`` and ``offset``.

    Pieces of one length are interchangeable, so each is numbered among its length and takes
    the place that the plan has for that number. A common length is numbered in many parts,
    whose sizes are added up first.
    """
    cut = staged(cut)
    part = F.pmod(F.xxhash64(id_column, "piece"), F.lit(1024))
    cut = cut.withColumn("part", part)
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("size"))
    # At most ``room`` rows, whatever the number of documents.
    counts = np.zeros(room + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("size").alias("size")).collect():
        counts[row["length"]] = row["size"]
    slots, sequences = [], 0
    taken = np.zeros(room + 1, np.int64)
    for lengths, times in plan(counts):
        offset = 0
        for n in lengths:
            slots.append((n, taken[n], sequences, offset))
            taken[n] += times
            offset += n
        sequences += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    firsts = (slots[:, 0] << 48) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(firsts, (length.to_numpy() << 48) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + number.to_numpy() - slots[at, 1], "offset": slots[at, 3]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy(id_column, "piece", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(order) - 1).join(starts, ["length", "part"])
    found = numbered.withColumn("place", placed("length", F.col("number") + F.col("before")))
    return found.select(id_column, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
