"""Fluency, whitening and infilling against brute force, on small made-up rows.

The rows hold nulls, empty and long texts, ties, repeated rows and extra
columns named like an operator's own.
"""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import fluency, infill, whitening

TEXTS = [None, "", " \n ", "The cat sat.\nthe CAT ran\n", "the dog sat\n\nthe dog ran", "ÄB äb the cat",
         "a " * 2000, "x" * 5000, "the cat sat.\nthe cat ran\n", "one <S> two\nthree", "日本。は\nい"]


def rows_of(spark, texts, **extra):
    added = "".join(f", {name} double" for name in extra)
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string" + added)


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_fluency_matches_counts_in_a_dictionary(spark, monkeypatch):
    weights = np.zeros((1 + 2 * fluency.LEVELS, 4))
    weights[0, 2:] = 0.6, 0.4
    weights[1:fluency.LEVELS + 1, 1:] = 0.5, 0.3, 0.2
    weights[fluency.LEVELS + 1:] = 0.4, 0.3, 0.2, 0.1
    monkeypatch.setattr(fluency, "learn_weights", lambda events, order: weights)
    docs = rows_of(spark, TEXTS, score=1.0, words=2.0)
    found = {r["doc_id"]: r for r in fluency.score(docs, F.col("doc_id") % 4 != 1).collect()}
    learned = [words_of(t) for i, t in enumerate(TEXTS) if i % 4 != 1]
    seen = [Counter(tuple(w[k:k + n]) for w in learned for k in range(len(w) - n + 1))
            for n in (1, 2, 3)]
    total, kinds = seen[0].total(), len(seen[0])
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, base, score = words_of(text), 0.0, 0.0
        for k, word in enumerate(words):
            base += math.log10((seen[0][(word,)] + 0.5) / (total + 0.5 * (kinds + 1)))
            shares, longest = [seen[0][(word,)] / total, 1 / (kinds + 1)], 0
            for n in (1, 2):
                context = tuple(words[k - n:k]) if k >= n else None
                if context and seen[n - 1][context]:
                    shares.insert(0, seen[n][(*context, word)] / seen[n - 1][context])
                    longest = n
            score += math.log10(np.dot(weights[longest * fluency.LEVELS][-len(shares):], shares))
        row = found[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(seen[0][(w,)] > 0 for w in words)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)


def test_fluency_of_texts_never_learned_beats_single_words(spark):
    cycle = "red orange yellow green blue violet".split()
    texts = [" ".join(cycle[(i + k) % 6] for k in range(30)) for i in range(200)] + [None]
    docs = rows_of(spark, texts)
    rows = fluency.score(docs, F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").collect()
    assert sum(r["score"] for r in rows) > 0.3 * sum(r["base_score"] for r in rows)
    assert fluency.score(docs.limit(0), F.lit(True)).count() == 0
    unlearned = fluency.score(docs, F.lit(None).cast("boolean")).first()
    assert unlearned["train_tokens"] == unlearned["n_known"] == 0 and unlearned["score"] <= 0


def test_weights_climb_to_the_best_likelihood(spark):
    rng = np.random.default_rng(1)
    shares = rng.random((400, 3)) ** 3
    events = spark.createDataFrame([(1, *map(float, row)) for row in shares],
                                   "level long, p0 double, p1 double, p2 double")
    found = fluency.learn_weights(events, 2)
    assert np.allclose(found.sum(1), 1) and found[0, 0] == 0
    grid = [(a / 50, b / 50, 1 - a / 50 - b / 50) for a in range(51) for b in range(51 - a)]
    best = max(np.log(np.maximum(shares @ w, 1e-300)).sum() for w in grid)
    assert np.log(shares @ found[1]).sum() > best - 0.5


def test_whitening_matches_exact_sums(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[200:250] = vectors[0]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6, [1.0], []]
    table = spark.createDataFrame(
        [(i, v, 1.0) for i, v in enumerate([*vectors.tolist(), *odd])],
        "vec_id long, embedding array<float>, n double")
    rows = whitening.whitened(table, 4).collect()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T.astype(float) - distinct.mean(0)[:, None], bias=True)
    values, turn = np.linalg.eigh(covariance)
    assert {(r["vec_id"], r["component"]) for r in rows} == {(i, c) for i in range(300) for c in (1, 2, 3, 4)}
    white = {(r["vec_id"], r["component"]): r["whitened"] for r in rows}
    for component in (1, 2, 3, 4):
        want = (x - sums / n) @ turn[:, -component] / np.sqrt(values[-component])
        got = np.array([white[i, component] for i in range(300)])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-8)
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum(int(d) ** 2 for d in n * x[r["vec_id"]] - sums)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())


@pytest.mark.parametrize("bits", [1, 9, 30])
def test_popcounts_are_products(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, (130, 5))
    parts = whitening.products(values, bits)
    exact = sum(part.astype(object) << (16 * k) for k, part in enumerate(parts))
    assert (exact == values.astype(object).T @ values.astype(object)).all()


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], "vec_id long, embedding array<double>")
    found = whitening.whitened(same).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in found] == [(1, 0, None, None)] * 4
    assert whitening.whitened(same.limit(0)).count() == 0


def test_infilling_matches_the_rule(spark):
    docs = rows_of(spark, TEXTS + ["line\n" * 40 + "end"] * 30, n=1.0, form=2.0)
    moved = infill.infill(docs)
    found = {r["doc_id"]: r for r in moved.withColumn(
        "back", infill.restored(F.col("output"), F.col("form"))).collect()}
    assert len(found) == len(TEXTS) + 30 and {r["form"] for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS + ["line\n" * 40 + "end"] * 30):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        cuts = sorted(x % (len(lines) + 1) for x in h[:2])
        one, two, three = ("".join(part) for part in (
            lines[:cuts[0]], lines[cuts[0]:cuts[1]], lines[cuts[1]:]))
        row = found[i]
        assert row["n"] == len(lines) and row["back"] == (text or "")
        if not text or "<S>" in text:
            want = ("plain", None, None, text or "")
        elif h[3] % 100 < 50:
            want = ("spm", len(one), len(two), f"<S>{three}<P>{one}<M>{two}")
        else:
            want = ("psm", len(one), len(two), f"<P>{one}<S>{three}<M>{two}")
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == want
    assert infill.infill(docs, share=0).filter("form <> 'plain'").count() == 0
    assert infill.infill(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ends, unit", [
    (infill.LINES, r"[^\n]*\n|[^\n]+"), (infill.SENTENCES, r"[^\n.!?。]*[\n.!?。]|[^\n.!?。]+"),
    (infill.WORDS, r"[^\n ]*[\n ]|[^\n ]+")])
def test_cuts_fall_on_the_ends_of_units(ends, unit):
    texts = [t or "" for t in TEXTS]
    units = infill.Units(texts, ends)
    parts = [re.findall(unit, t) for t in texts]
    assert units.count.tolist() == list(map(len, parts))
    for wanted in (0, 1, 3, 1999, 9999):
        found = units.cut(np.minimum(wanted, units.count))
        assert found.tolist() == [sum(map(len, p[:wanted])) for p in parts]


def test_class_matrix_answers_like_a_list():
    classes = np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint8)
    matrix = infill.ClassMatrix(classes)
    for kind in range(4):
        places = np.nonzero(classes == kind)[0]
        assert (matrix.select(kind, np.arange(len(places))) == places).all()
        assert (matrix.rank(kind, np.arange(1001)) == np.searchsorted(places, np.arange(1001))).all()
