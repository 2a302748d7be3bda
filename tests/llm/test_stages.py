"""The corpus pipeline's stages on made-up rows, one by one."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import packing, passages, quality, repeats
from ledgerlens.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, n_chars long, n_words string, spans string, doc string"


def prose(seed, count):
    """Made-up words of two to eight letters, a full stop after every twelfth."""
    rng = np.random.default_rng(seed)
    words = ["".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(count)]
    return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(1, 80), prose(2, 90), prose(1, 80), None, "", "too short", prose(3, 200) + " extra", prose(3, 200), "### $$$ " * 90]
    return spark.createDataFrame([(i, t, len(t or ""), "w", "s", "d") for i, t in enumerate(texts)], SCHEMA)


def test_stages_keep_their_columns_and_decide(spark, docs):
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        kept[name] = {r["doc_id"] for r in found.collect()}
    assert kept["quality rules"] == {0, 1, 2, 6, 7}
    assert kept["exact dedup"] == {0, 1, 3, 5, 6, 7, 8}
    assert kept["SimHash near-dedup"] == {0, 1, 3, 5, 6, 8}


@pytest.mark.parametrize("stage", [corpus_pipeline.apply_quality_rules, corpus_pipeline.cut_repeated_passages])
def test_each_text_is_judged_once(spark, docs, stage):
    plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1, plan


def test_base_counts_equal_plain_counting(spark):
    texts = [prose(5, 60), "a b c a b c\na b c\n\na b c", "x  y\tz #1 <b> 100%\n x", None, "日本 語 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.assess(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = [prose(7, 300), None, "short", prose(8, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, room = Tokenizer.from_file(vocabulary()), 64
    found = packing.pack(packing.pieces(docs, vocabulary(), room), room).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == room for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    for sequence in {r["sequence_id"] for r in found}:
        inside = sorted((r["offset"], r["length"]) for r in found if r["sequence_id"] == sequence)
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist() and sum(n for _, n in inside) <= room


def test_clashing_columns_come_back_as_they_were(spark, docs):
    named = docs.withColumnRenamed("n_words", "body")
    for found in (repeats.without_repeats(named, length=40, anchor=12), passages.without_repeated_passages(named)):
        assert {tuple(r) for r in found.select("doc", "body", "spans").collect()} == {("d", "w", "s")}
