"""Passages of many words that occur more than once, found exactly whatever their words' lengths.

Each word is replaced by a code of fixed size, so passages of equal word count are strings of
equal length, and the search for repeated strings finds them.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from ledgerlens.llm.frames import without
from ledgerlens.llm.repeats import repeated_spans

#: Bytes of a word's code: enough to tell millions of words apart, and about as long as a word.
CODE = 6
#: Chinese characters and Japanese kana, which are written without spaces.
_UNSPACED = "ぁ-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
_RESULT = ["clean_text", "removed_words"]


def coded(text: str) -> bytes:
    """The codes of the words of ``text``, one after the other."""
    return b"".join([xxh3_64_digest(word)[:CODE] for word in _WORD.findall(text)])


def cut(text: str, spans: list, words: int) -> tuple[str, int]:
    """``text`` without the passages that ``spans`` of its codes hold, and the number of words removed.

    ``spans`` are sorted runs of repeated strings as long as the codes of ``words`` words. Only
    strings that start with a whole code are passages.
    """
    starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    parts, end, removed = [], 0, 0
    for a, b in spans:
        first, last = -(-int(a) // CODE), int(b) // CODE - words
        if first <= last:
            if first > end:
                parts.append(text[starts[end] if end else 0 : starts[first]])
            removed += max(0, last + words - max(first, end))
            end = max(end, last + words)
    parts.append(text[starts[end] if end else 0 :])
    return "".join(parts), removed


def without_repeated_passages(docs: DataFrame, words: int = 51, anchor: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the passages of ``words`` words and more that occur more than once.

    A word is removed, with the white space after it, if a passage of ``words`` words covers it
    that also starts elsewhere, in the same text or another; passages may overlap and are judged
    on the input. White space separates words but is not compared, and each Chinese or Japanese
    character counts as a word. ``anchor`` is the number of words that passages are grouped by.
    Null texts count as empty. Adds ``clean_text`` and ``removed_words``, in place of columns
    with their names.
    """
    docs = without(docs, _RESULT, id_column, text_column)
    key = {"doc": F.xxhash64(id_column), "body": F.xxhash64(text_column)}

    @F.pandas_udf("binary")
    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series([coded(text or "") for text in texts], dtype=object)

    texts = docs.select(*(c.alias(n) for n, c in key.items()), codes(text_column).alias("text"), F.lit(1).cast("long").alias("copies"))
    spans = repeated_spans(texts, words * CODE, anchor * CODE)
    # Bounded by the text: a span for each of its stretches at most.
    spans = spans.groupBy("doc", "body").agg(F.sort_array(F.collect_set(F.array("from", "to"))).alias("spans"))

    @F.pandas_udf("clean_text string, removed_words long")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(text or "", 0) if found is None else cut(text or "", found, words) for text, found in zip(texts, spans)]
        return pd.DataFrame(rows, columns=_RESULT)

    # As in the quality rules, this keeps Spark from running the function twice.
    rows = docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in key.items())).join(spans, ["doc", "body"], "left")
    return rows.select("row", kept.asNondeterministic()(F.col("row")[text_column], "spans").alias("kept")).select("row.*", "kept.*")
