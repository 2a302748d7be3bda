"""A dataset manifest: one digest that stands for all rows, and a proof of every row.

The rows of a group are the leaves of a tree, and the groups' roots are the leaves of one more
tree. A parent is the SHA-256 of its children's digests, written as hexadecimal text. That text
fills one block of the hash exactly, so what the hash knows before each child is a state of 32
bytes. The tree keeps these states. A proof of a row resumes them: it hashes the row's digest
and the siblings to its right, and never those to its left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import staged

#: Children of a parent.
FAN = 16
#: Generations that one task climbs, and the nodes that it reads to do so.
ROUNDS = 3
CHUNK = FAN**ROUNDS

# SHA-256 takes its constants from the fractions of the roots of the first primes.
_PRIMES = [n for n in range(2, 312) if all(n % k for k in range(2, math.isqrt(n) + 1))]
_INITIAL = np.array([int(math.sqrt(p) % 1 * 2**32) for p in _PRIMES[:8]], np.uint32)
_ROUND_KEYS = np.array([int(math.cbrt(p) % 1 * 2**32) for p in _PRIMES[:64]], np.uint32)
_HEX = np.frombuffer(bytes(range(256)).hex().encode(), np.uint16)

#: How a node leads to its parent: the hash state before it and the siblings to its right.
#: A step without children leads nowhere.
STEP = np.dtype([("state", np.uint32, 8), ("children", np.uint32), ("right", np.uint32), ("digests", np.uint32, (FAN - 1, 16))])


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def compress(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The SHA-256 states (n x 8 words) after one more block each (n x 16 words)."""
    words = list(np.ascontiguousarray(blocks.T))
    for i in range(48):
        early, late = words[i + 1], words[i + 14]
        mixed = _turned(early, 7) ^ _turned(early, 18) ^ (early >> np.uint32(3))
        mixed += _turned(late, 17) ^ _turned(late, 19) ^ (late >> np.uint32(10))
        words.append(words[i] + words[i + 9] + mixed)
    a, b, c, d, e, f, g, h = np.ascontiguousarray(states.T)
    for key, word in zip(_ROUND_KEYS, words):
        first = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ (e & (f ^ g))) + (word + key)
        second = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return states + np.stack((a, b, c, d, e, f, g, h), axis=1)


def _finished(states: np.ndarray, children: np.ndarray) -> np.ndarray:
    """The digests, as text, of hashes that have read the digests of all ``children``."""
    padding = np.zeros((len(states), 16), np.uint32)
    padding[:, 0] = 1 << 31
    padding[:, 15] = children * 512
    digests = compress(states, padding).astype(">u4").view(np.uint8)
    return _HEX[digests].view(">u4").astype(np.uint32)


def _words(digests: pa.Array) -> np.ndarray:
    """Digests in hexadecimal text as rows of 16 words."""
    return np.frombuffer("".join(digests.to_pylist()).encode(), ">u4").reshape(-1, 16).astype(np.uint32)


def _texts(words: np.ndarray) -> list[str]:
    text = words.astype(">u4").tobytes().decode()
    return [text[i : i + 64] for i in range(0, len(text), 64)]


def parents(runs: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parents of nodes, and the hash state that each parent had before each node.

    ``runs`` holds the index of each parent's first child.
    """
    children = np.diff(np.append(runs, len(digests)))
    states = np.tile(_INITIAL, (len(runs), 1))
    before = np.empty((len(digests), 8), np.uint32)
    for slot in range(int(children.max(initial=0))):
        wide = np.flatnonzero(children > slot)
        before[runs[wide] + slot] = states[wide]
        states[wide] = compress(states[wide], digests[runs[wide] + slot])
    return _finished(states, children), before


def resume(digests: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The digests of the parents that have ``digests`` in place of the nodes of ``steps``."""
    states = compress(steps["state"], digests)
    for k in range(int(steps["right"].max(initial=0))):
        more = np.flatnonzero(steps["right"] > k)
        states[more] = compress(states[more], steps["digests"][more, k])
    return np.where(steps["children"][:, None] > 0, _finished(states, steps["children"]), digests)


class _Chunks:
    """Whole chunks of nodes and the generations above them, up to one node a chunk."""

    def __init__(self, chunk: np.ndarray, position: np.ndarray, size: np.ndarray, digests: np.ndarray):
        self.steps: list[np.ndarray] = []
        self.siblings: list[list[str]] = []
        self.parent: list[np.ndarray] = []
        for _ in range(ROUNDS):
            count = len(digests)
            new = np.append(True, (chunk[1:] != chunk[:-1]) | (position[1:] // FAN != position[:-1] // FAN))[:count]
            runs = np.flatnonzero(new)
            parent = np.cumsum(new) - 1
            above, before = parents(runs, digests)
            children = np.diff(np.append(runs, count))
            # A tree of one node is complete.
            single = size[runs] == 1
            above[single] = digests[runs[single]]
            steps = np.zeros(count, STEP)
            steps["state"] = before
            steps["children"] = np.where(single, 0, children)[parent]
            steps["right"] = (runs + children)[parent] - np.arange(count) - 1
            for k in range(FAN - 1):
                more = np.flatnonzero(steps["right"] > k)
                steps["digests"][more, k] = digests[more + k + 1]
            text = digests.astype(">u4").tobytes().decode()
            ends = (runs + children)[parent]
            self.siblings.append([text[a * 64 : i * 64] + text[i * 64 + 64 : b * 64] for i, (a, b) in enumerate(zip(runs[parent].tolist(), ends.tolist()))])
            self.steps.append(steps)
            self.parent.append(parent)
            chunk, position, size, digests = chunk[runs], position[runs] // FAN, -(-size[runs] // FAN), above
        self.roots = digests

    def proofs(self, steps: list[bytes], siblings: list[str]) -> tuple[np.ndarray, list[str]]:
        """The steps from each node to the root and the digests beside its way, level by level.

        Both are given for the chunks' own roots.
        """
        longest = max(map(len, steps), default=0)
        steps = np.frombuffer(b"".join(s.ljust(longest, b"\0") for s in steps), STEP).reshape(len(steps), longest // STEP.itemsize)
        for own, beside, parent in zip(self.steps[::-1], self.siblings[::-1], self.parent[::-1]):
            steps = np.concatenate((own[:, None], steps[parent]), axis=1)
            siblings = [text + siblings[p] for text, p in zip(beside, parent.tolist())]
        return steps[:, (steps["children"] > 0).any(axis=0)], siblings


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted nodes in tables of about ``CHUNK`` rows that end with a chunk, and the row at which each chunk starts."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table)
        edges = np.flatnonzero(np.diff(starts // CHUNK, prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], len(starts) - 1)):
            if b > a:
                yield table.slice(starts[a], starts[b] - starts[a]), starts[a:b] - starts[a]
        rest = table.slice(starts[-1]) if len(starts) else table
    if rest is not None and rest.num_rows:
        yield rest, _starts(rest)


def _starts(table: pa.Table) -> np.ndarray:
    tree = table["tree"].combine_chunks().dictionary_encode().indices.to_numpy()
    chunk = table["chunk"].to_numpy()
    return np.flatnonzero(np.append(True, (tree[1:] != tree[:-1]) | (chunk[1:] != chunk[:-1]))[: len(tree)])


def _climbed(table: pa.Table, starts: np.ndarray) -> _Chunks:
    chunk = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
    return _Chunks(chunk, table["position"].to_numpy(), table["size"].to_numpy(), _words(table["digest"]))


def _chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in _whole_chunks(batches):
        first, roots = table.take(starts), _climbed(table, starts).roots
        sizes = -(-first["size"].to_numpy() // CHUNK)
        columns = [first["tree"], first["chunk"], pa.array(sizes), pa.array(_texts(roots), pa.string())]
        yield from pa.table(columns, ["tree", "position", "size", "digest"]).to_batches()


def _proven(table: pa.Table, starts: np.ndarray) -> tuple[pa.Table, pa.Table, np.ndarray, list[str]]:
    """The nodes of chunks that each start with their way to the root.

    Returns the nodes, the way of each one's chunk, and each one's own steps and siblings.
    """
    ways = table.take(starts)
    led = np.zeros(table.num_rows, bool)
    led[starts] = True
    nodes, starts = table.filter(pa.array(~led)), starts - np.arange(len(starts))
    steps, siblings = _climbed(nodes, starts).proofs(ways["steps"].to_pylist(), ways["siblings"].to_pylist())
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, nodes.num_rows)))
    return nodes, ways.take(owner), steps, siblings


def _descended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in _whole_chunks(batches):
        nodes, ways, steps, siblings = _proven(table, starts)
        columns = [nodes["tree"], nodes["position"], pa.array([s.tobytes() for s in steps], pa.binary()), pa.array(siblings, pa.string()), ways["subroot"]]
        yield from pa.table(columns, ["tree", "position", "steps", "siblings", "subroot"]).to_batches()


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in _whole_chunks(batches):
        nodes, ways, steps, siblings = _proven(table, starts)
        folded = _words(nodes["replacement"])
        for k in range(steps.shape[1]):
            folded = resume(folded, steps[:, k])
        columns = [nodes["id"], nodes["digest"], ways["subroot"], pa.array(siblings, pa.string()), pa.array(_texts(folded), pa.string())]
        yield from pa.table(columns, ["id", "leaf", "subroot", "siblings", "folded_root"]).to_batches()


def row_digest(*values: Column) -> Column:
    """SHA-256 over values that tells apart where one ends and the next begins; null is not empty."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their tree and the tree's ``size``.

    A tree of any size is spread over many tasks: each numbers a range of nodes, and the sizes
    of the ranges before it are added.
    """
    sort = ["tree", *order]
    ranged = staged(nodes.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("serial", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("range", F.shiftright("serial", 33))
    parts = ranged.groupBy("tree", "range").agg(F.min("serial").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    found = ranged.join(parts, ["tree", "range"]).withColumn("position", F.col("serial") + F.col("shift"))
    return found.drop("serial", "shift", "range")


def _chunked(nodes: DataFrame) -> DataFrame:
    """``nodes``, dealt out and sorted so that each chunk is met whole."""
    return nodes.repartition("tree", "chunk").sortWithinPartitions("tree", "chunk", "position")


def _generations(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the generations above them, each a chunk higher, up to one node a tree."""
    chunk = F.floor(F.col("position") / CHUNK)
    found = [leaves.withColumn("chunk", chunk)]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = _chunked(found[-1].select("tree", "chunk", "position", "size", "digest"))
        above = below.mapInArrow(_chunk_roots, "tree string, position long, size long, digest string")
        found.append(staged(above).withColumn("chunk", chunk))
        largest = -(-largest // CHUNK)
    return found


def _led(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """``nodes`` with, before each chunk, a row that holds the way from the chunk to the root."""
    ways = ways.select("tree", F.col("position").alias("chunk"), "steps", "siblings", "subroot", F.lit(-1).cast("long").alias("position"))
    return _chunked(nodes.unionByName(ways, allowMissingColumns=True))


def _ways(generations: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways to the root from all nodes of the first of ``generations``.

    ``ways`` holds those of the last one, which has one node for each tree.
    """
    for nodes in generations[-2::-1]:
        ways = staged(_led(nodes, ways).mapInArrow(_descended, "tree string, position long, steps binary, siblings string, subroot string"))
    return ways


def prove(rows: DataFrame, leaf: Column, replacement: Column | None = None, id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """A proof of every row of ``rows`` against one digest of them all.

    ``leaf`` is the digest of a row. The leaves of a group are ordered by id and then by digest,
    null ids first; groups are ordered by the bytes of their name, the null group first. Returns,
    for each row, its id, ``leaf``, ``subroot`` (its group's root), ``root``, ``siblings`` (the
    digests that prove it, level by level, joined) and ``folded_root``, to which the
    ``replacement`` digest, or the leaf where that is null, folds with these siblings. A row is
    intact if that is the ``root``. Repeated rows are leaves of their own. An empty table has no
    root and gives no rows.
    """
    new = F.coalesce(replacement, leaf) if replacement is not None else leaf
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = staged(rows.select(F.col(id_column).alias("id"), group.alias("tree"), leaf.alias("digest"), new.alias("replacement")))
    kind = leaves.schema["id"].dataType.simpleString()
    groups = _generations(_numbered(leaves, "id", "digest"))
    # One row for each group.
    subroots = staged(_numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    whole = _generations(subroots)
    root = whole[-1].select("digest").first()
    none = [F.lit(b"").alias("steps"), F.lit("").alias("siblings"), F.lit("").alias("subroot")]
    ways = _ways(whole, whole[-1].select("tree", "position", *none))
    names = subroots.select("position", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    ways = ways.drop("tree", "subroot").join(names, "position").withColumn("position", F.lit(0).cast("long"))
    proofs = _led(groups[0], _ways(groups[1:], ways)).mapInArrow(_folded, f"id {kind}, leaf string, subroot string, siblings string, folded_root string")
    return proofs.withColumn("root", F.lit(root and root[0]).cast("string")).withColumnRenamed("id", id_column)
