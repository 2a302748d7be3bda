"""Byte-pair encoding and decoding of whole documents.

A text is split into words, and the words that a task has not met lately are encoded together:
the symbols of all words lie in one flat array, and each pass finds the known pairs by binary search over the
sorted pair keys and merges, in every word at once, those of the word's lowest rank. Token ids
travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import ragged, slices

#: Words of byte-level vocabularies: contractions, then letters, digits or other marks, each
#: with the space before them, then the remaining white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Stretches whose ids a task keeps from one batch to the next; beyond that it starts anew.
KNOWN = 1 << 19
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Spaces that do not stand alone between two other characters.
_LOOSE = rf" {_SPACE}|{_SPACE} |\A | \z"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """A byte-level vocabulary as arrays: the same size whatever the corpus."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    spelling: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    special: dict[str, int]
    #: Stretches of text that were encoded before, their ids one after the other and where these end.
    places: dict[str, int] = field(default_factory=dict)
    known_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    known_ends: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read the JSON file of a byte-level BPE tokenizer."""
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        ids, letters = described["model"]["vocab"], _byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        size = 1 + max([*ids.values(), *special.values()])
        spelled = [b""] * size
        for token, i in ids.items():
            spelled[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, i in special.items():
            spelled[i] = token.encode()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys, ranks = np.unique(keys, return_index=True)
        lengths = np.array([len(s) for s in spelled], np.int64)
        return cls(
            byte_ids=np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64),
            pair_keys=keys, pair_ranks=ranks, pair_ids=made[ranks],
            spelling=np.frombuffer(b"".join(spelled), np.uint8),
            starts=np.cumsum(lengths) - lengths, lengths=lengths, special=special,
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and the number of ids of each."""
        size, never = len(self.lengths), len(self.pair_keys)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # The known pair that starts at each symbol, as its place among the sorted keys.
        ranks, ids = np.append(self.pair_ranks, never), np.append(self.pair_ids, 0)
        pair = np.full(len(symbols), never)
        stale = np.arange(len(symbols) - 1)
        done_ids, done_owners = [], []
        while len(symbols):
            key = symbols[stale] * size + symbols[stale + 1]
            at = np.minimum(np.searchsorted(self.pair_keys, key), never - 1)
            pair[stale] = np.where((self.pair_keys[at] == key) & (owner[stale] == owner[stale + 1]), at, never)
            rank = ranks[pair]
            head = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, head), np.diff(np.append(head, len(owner))))
            chosen = np.flatnonzero((rank == lowest) & (rank < never))
            # In a run such as "aaa" every other pair is free to merge.
            order = np.arange(len(chosen))
            run_head = np.append(True, np.diff(chosen) != 1)[: len(chosen)]
            chosen = chosen[(order - np.maximum.accumulate(np.where(run_head, order, 0))) % 2 == 0]
            symbols[chosen] = ids[pair[chosen]]
            keep = lowest < never
            done_ids.append(symbols[~keep])
            done_owners.append(owner[~keep])
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
            stale = moved[chosen]
            pair[stale] = never
            beside = np.zeros(len(symbols) + 1, bool)
            beside[stale] = beside[stale - 1] = True
            stale = np.flatnonzero(beside[: max(len(symbols) - 1, 0)])
        ids, owners = np.concatenate([np.zeros(0, np.int64), *done_ids]), np.concatenate([np.zeros(0, np.int64), *done_owners])
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))

    def _split(self, text: str) -> list[str | tuple[str]]:
        """The words of ``text``; a special token's text is in a tuple."""
        if not any(token in text for token in self.special):
            return WORDS.findall(text)
        tokens = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        parts = re.split(f"({tokens})", text)
        return [w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else WORDS.findall(part))]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each text's ids begin and end.

        A space between two other characters always begins a word. So the stretches between
        such spaces are encoded by themselves, and their ids are kept for later texts. A text
        with other spaces, or with special tokens, is a stretch of its own.
        """
        whole = pc.match_substring_regex(texts, _LOOSE)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        apart = texts.filter(whole).to_pylist()
        whole = whole.to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        parts, offsets = parts.flatten(), offsets - offsets[0]
        coded = parts.dictionary_encode()
        spaced = coded.dictionary.to_pylist()
        firsts = parts.take(pa.array(offsets[:-1])).to_pylist()

        if len(self.places) + len(spaced) > KNOWN:
            self.places, self.known_ids, self.known_ends = {}, self.known_ids[:0], self.known_ends[:1]
        new = [s for s in spaced if s not in self.places]
        found = WORDS.findall("".join(map(" ".__add__, new)))
        ends = np.searchsorted(np.cumsum([*map(len, found)]), np.cumsum([len(s) + 1 for s in new])) + 1
        others = [self._split(t) for t in (*firsts, *apart)]
        words = [*found, *chain.from_iterable(others)]
        ids, lengths = self._encode_words([b"" if isinstance(w, tuple) else w.encode() for w in words])
        if special := [i for i in range(len(found), len(words)) if isinstance(words[i], tuple)]:
            ids = np.insert(ids, np.cumsum(lengths)[special], [self.special[words[i][0]] for i in special])
            lengths[special] = 1
        word_ends = np.concatenate((ends, len(found) + np.cumsum([*map(len, others)]))).astype(np.int64)
        id_ends = np.append(0, np.cumsum(lengths))[word_ends]

        # The known stretches, with the new ones among them, and then the others.
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        all_ids = np.concatenate((self.known_ids, ids.astype(np.uint32)))
        all_ends = np.concatenate((self.known_ends, len(self.known_ids) + id_ends))
        self.known_ends = all_ends[: len(self.places) + 1].copy()
        self.known_ids = all_ids[: self.known_ends[-1]].copy()

        count = np.ones(len(texts), np.int64)
        count[~whole] = np.diff(offsets)
        first = np.cumsum(count) - count
        stretch = np.empty(int(count.sum()), np.int64)
        at = np.fromiter(map(self.places.__getitem__, spaced), np.int64, len(spaced))
        stretch[ragged(first[~whole], count[~whole])] = at[coded.indices.to_numpy()]
        stretch[first[~whole]] = len(self.places) + np.arange(len(firsts))
        stretch[first[whole]] = len(self.places) + len(firsts) + np.arange(len(apart))
        sizes = np.diff(all_ends)[stretch]
        return all_ids[ragged(all_ends[:-1][stretch], sizes)], np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(count))]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell; bytes that are no valid UTF-8 become U+FFFD."""
        ids = ids.astype(np.int64)
        return self.spelling[ragged(self.starts[ids], self.lengths[ids])].tobytes().decode(errors="replace")


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """The token ids of every text as the tokenizer of the ``vocabulary`` file gives them.

    Returns the id column and ``ids`` (binary), a row for each row of ``docs``, and with
    ``decoded`` also ``text``, which the ids spell. Null texts count as empty and have no ids;
    the text of a special token stands for that token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = shared.value.encode(part["text"])
                each = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = {"id": part["id"], "ids": pa.array([i.tobytes() for i in each], pa.binary())}
                if decoded:
                    columns["text"] = pa.array([shared.value.decode(i) for i in each], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids binary" + ", text string" * decoded).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary: str, column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text that its token ids spell added; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))

    @F.pandas_udf("string")
    def spelled(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: None if ids is None else shared.value.decode(np.frombuffer(ids, np.uint32)))

    return encoded.withColumn(text_column, spelled(column))
