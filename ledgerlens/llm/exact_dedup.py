"""Exact duplicates, found by inserting whole texts into Patricia tries.

Texts are dealt out by length and content hash. Each task inserts the full byte strings it gets
into a compressed radix trie whose terminal nodes hold the smallest identifier and the number
of copies. Rows come to the trie in byte order, so a trie that grows too large writes out the
subtrees that its input has passed and forgets them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import without

#: Bytes of edge labels that a trie holds before it writes subtrees out.
TRIE_BYTES = 64 << 20
_RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def _shared(a: bytes, b: bytes) -> int:
    """The length of the common prefix of two byte strings that differ."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """An edge label, the nodes below by first byte and, at the end of a string, its record."""

    __slots__ = ("below", "label", "record")

    def __init__(self, label: bytes, record: list | None = None) -> None:
        self.label, self.record, self.below = label, record, {}


class Trie:
    """A Patricia trie from byte strings to [key, smallest identifier, copies]."""

    def __init__(self) -> None:
        self.root, self.held = Node(b""), 0

    def insert(self, text: bytes, key: object, smallest: object, copies: int) -> None:
        """Add ``copies`` of ``text``; of two identifiers the smaller stays, null only beside null."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.held += len(text) - at
                node, at = child, len(text)
            elif text.startswith(child.label, at):
                node, at = child, at + len(child.label)
            else:
                cut = _shared(child.label, text[at : at + len(child.label)])
                upper = node.below[text[at]] = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.below[child.label[0]] = child
                node, at = upper, at + cut
        if node.record is None:
            node.record = [key, smallest, copies]
            return
        known = node.record
        known[1] = min((i for i in (known[1], smallest) if i is not None), default=None)
        known[2] += copies

    def drain(self, before: bytes | None = None) -> Iterator[tuple[bytes, list]]:
        """Take out and return all strings, or the subtrees wholly before the string ``before``."""
        stack = [(self.root, b"", before is not None)]
        while stack:
            node, prefix, on_path = stack.pop()
            text = prefix + node.label
            if node.record and not (on_path and text == before):
                yield text, node.record
                node.record = None
            for first in sorted(node.below, reverse=True):
                child = node.below[first]
                inside = on_path and before.startswith(text + child.label)
                if inside or not on_path or text + child.label < before:
                    stack.append((child, text, inside))
                    if not inside:
                        del node.below[first]
                        self.held -= len(child.label)


def _counted(batches: Iterator[pa.RecordBatch], in_order: bool) -> Iterator[pa.RecordBatch]:
    """Rows (text, text_sha256, smallest, copies) with those of equal texts combined."""
    trie, text = Trie(), None
    schema = None

    def rows(found: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
        texts, records, size = [], [], 0
        for t, r in found:
            texts.append(b"" if in_order else t)
            records.append(r)
            size += len(texts[-1])
            if size > TRIE_BYTES // 4 or len(texts) == 50_000:
                yield batch(texts, records)
                texts, records, size = [], [], 0
        if texts:
            yield batch(texts, records)

    def batch(texts: list[bytes], records: list[list]) -> pa.RecordBatch:
        keys, smallest, copies = zip(*records)
        arrays = [pa.array(x, schema.field(i).type) for i, x in enumerate((texts, keys, smallest, copies))]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    for part in batches:
        schema = part.schema
        for text, key, smallest, copies in zip(*(part.column(i).to_pylist() for i in range(4))):
            trie.insert(text, key, smallest, copies)
            if trie.held > TRIE_BYTES:
                yield from rows(trie.drain(before=text if in_order else None))
    if schema is not None:
        yield from rows(trie.drain())


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the group of equal texts that each row belongs to.

    Texts are equal when they are identical after each run of ASCII white space is replaced by
    one space; null counts as empty. Adds ``keep_id`` (the group's smallest identifier),
    ``group_size``, ``kept`` (whether the row carries that identifier) and ``text_sha256``, in
    place of columns that have these names. Identifiers should be unique: rows that repeat the
    smallest one are all kept. Null identifiers are kept only in a group that has no other.

    Copies are combined before the shuffle, so a hot text reaches its trie once for each map
    task. Only keys and counts are joined back to the rows.
    """
    plain = F.regexp_replace(F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    docs = without(docs, _RESULT, id_column, text_column)
    keyed = docs.withColumn("text_sha256", F.sha2(plain, 256))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"text binary, text_sha256 string, keep_id {kind}, group_size long"
    texts = docs.select(
        plain.cast("binary").alias("text"), F.sha2(plain, 256).alias("text_sha256"),
        F.col(id_column).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    )
    groups = (
        texts.mapInArrow(lambda batches: _counted(batches, in_order=False), schema)
        .repartition(F.octet_length("text"), "text_sha256")
        .sortWithinPartitions("text")
        .mapInArrow(lambda batches: _counted(batches, in_order=True), schema)
        .drop("text")
    )
    kept = F.col(id_column).eqNullSafe(F.col("keep_id"))
    return keyed.join(groups, "text_sha256").withColumn("kept", kept).select(*docs.columns, *_RESULT)
