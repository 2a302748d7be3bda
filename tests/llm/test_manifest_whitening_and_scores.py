"""The manifest, whitening and the quality classifier over small rows that the tests make up."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle, quality_model, whitening

SCHEMA = "doc_id long, text string, source string, leaf string, root int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    """A tree of digests from its leaves up, by plain hashing."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def test_states_resume_to_the_digest_of_a_plain_hash():
    digests = [sha(str(i)) for i in range(21)]
    words = merkle._words(pa.array(digests))
    above, before = merkle.parents(np.array([0, 16]), words)
    assert merkle._texts(above) == [sha(*digests[:16]), sha(*digests[16:])]
    step = np.zeros(1, merkle.STEP)
    step["state"], step["children"], step["right"] = before[18], 5, 2
    step["digests"][0, :2] = words[19:]
    new = sha("new")
    assert merkle._texts(merkle.resume(merkle._words(pa.array([new])), step)) == [sha(*digests[16:18], new, *digests[19:])]


def test_every_row_is_proven_and_changes_are_found(spark):
    # Made-up rows: a group with more rows than one task climbs at once, groups of one row, the null group, repeats.
    rows = [(i, f"text {i}", "hot", "x", 1) for i in range(4500)] + [(5000 + i, None, f"s{i:02}é", None, None) for i in range(20)]
    rows += [(6000, "same", None, "x", 1)] * 3 + [(None, "no id", "", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    changed = F.when(F.col("doc_id") % 7 == 0, F.sha2(F.lit("tampered"), 256))
    found = merkle.prove(docs, leaf, changed).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, text, source, *_ in rows:
        groups.setdefault(source, []).append((i, sha(value(i), value(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([d for _, d in sorted(groups[s], key=lambda x: (x[0] is not None, x))]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    expected = []
    for j, name in enumerate(names):
        for i, (doc, digest) in enumerate(sorted(groups[name], key=lambda x: (x[0] is not None, x))):
            folded, beside = sha("tampered") if doc is not None and doc % 7 == 0 else digest, ""
            for tree, at in ((trees[name], i), (top, j)):
                for nodes in tree[:-1]:
                    run = nodes[at // 16 * 16 :][:16]
                    beside += "".join(run[: at % 16] + run[at % 16 + 1 :])
                    folded = sha(*run[: at % 16], folded, *run[at % 16 + 1 :])
                    at //= 16
            expected.append((doc, digest, trees[name][-1][0], beside, folded, top[-1][0]))
    key = lambda r: (r[0] is not None, *r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r["doc_id"] for r in found if r["folded_root"] != r["root"]} == {i for i, *_ in rows if i is not None and i % 7 == 0}


def test_a_manifest_of_no_rows_is_empty(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA), merkle.row_digest(F.col("text"))).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 12])
def test_components_are_the_leading_eigenvectors(size):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    # Two eigenvalues are equal, and the smallest ones are zero.
    values = np.array([9, 4, 4, 1, 0.5, 1e-3, *[0] * 6], float)[:size]
    found, axes = whitening.components(basis * values @ basis.T, 8)
    assert np.allclose(found, values[values > 0][:8], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose((basis * values @ basis.T) @ axes, axes * found, atol=1e-12)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:3] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(4)
    found = whitening.whitened_components(whitening.whole_vectors(table, 1024, 100_000), 3).toPandas()
    whole = np.floor(1024 * np.array(vectors + vectors[:3], np.float32).astype(float)).astype(int) + 100_000
    away = len(whole) * whole - whole.sum(axis=0)
    places = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    wanted = (away / len(whole)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert np.allclose(np.abs(places), np.abs(wanted), atol=1e-9) and np.allclose(np.abs(places.T @ wanted) / len(whole), np.eye(3), atol=1e-9)
    assert [int(d) for d in found.sort_values("vec_id")["deviation"][::3]] == (away**2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values[:-4:-1] / values.sum())
    assert found["identity_error"].max() < 1e-9


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([], [(1, [0.5, 0.25])] * 3):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert whitening.whitened_components(whitening.whole_vectors(table, 1024, 0), 8).collect() == []


def test_pairs_of_features_are_summed_in_linear_time():
    rng = np.random.default_rng(2)
    texts = pa.array(["One two two three", "", None, "a " * 50, "Five! six, seven 8 #"])
    described = quality_model.features(texts, [pa.array([1.0, None, 3.0, 4.0, 5.0])])
    size = quality_model.BUCKETS + described[3].shape[1]
    machine = quality_model.Machine(0.3, rng.normal(size=size), rng.normal(0, 0.3, (size, 4)), np.zeros(described[3].shape[1]), np.ones(described[3].shape[1]))
    words, values, counts, statistics = described
    ends = np.cumsum(counts)
    for i, score in enumerate(quality_model.probability(machine, *described)):
        at = [*words[ends[i] - counts[i] : ends[i]], *range(quality_model.BUCKETS, size)]
        x = [*values[ends[i] - counts[i] : ends[i]], *np.nan_to_num(np.clip(statistics[i], -4, 4))]
        raw = machine.bias + sum(machine.weights[a] * v for a, v in zip(at, x))
        raw += sum(machine.vectors[at[j]] @ machine.vectors[at[k]] * x[j] * x[k] for j in range(len(at)) for k in range(j))
        assert score == pytest.approx(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(6)
    # Made-up texts: good ones are prose, bad ones carry marks on every word or shout.
    word = lambda: "".join(map(chr, rng.integers(97, 110, rng.integers(2, 8))))
    prose = [" ".join(word() for _ in range(60)).capitalize() + "." for _ in range(400)]
    texts = [p if i % 3 else p.upper() if i % 2 else p.replace(" ", "### ") for i, p in enumerate(prose)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(400, None)], "doc_id long, quality int")
    machine = quality_model.fit(docs, labels, rows=250)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, machine).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 400)]) > 0.95
