"""Fingerprints of texts: sizes, merging, and containment against whole shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import LONG, ODD, WORDS, documents
from tidemark.llm import fingerprints as fp

# The words of the long text repeat after 977 x 13 places.
N_RUNS = 977 * 13


def _compare(spark, pairs, measure):
    rows = spark.createDataFrame(pairs, "a string, b string")
    return [r[0] for r in rows.select(
        measure(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))).collect()]


def test_fingerprints_of_odd_texts(spark):
    rows = documents(spark).select("doc_id", fp.fingerprint(F.col("text")).alias("own"))
    own = {r.doc_id: r.own for r in rows.collect()}
    assert own[1] == own[2] and len(own[1]) == 11  # A-Z case doesn't count, 15 words have 11 runs
    assert own[3] == own[4] == own[5] == []
    assert len(own[7]) == len(own[8]) == 1
    assert all(h == sorted(set(h)) and min(h, default=0) >= 0 for h in own.values())
    assert len(own[6]) == pytest.approx(N_RUNS / 16, rel=0.15)
    assert documents(spark, []).select(fp.fingerprint(F.col("text"))).count() == 0


def test_containment_of_unequal_texts(spark):
    words = LONG.split()
    part, other = " ".join(words[5000:9000]), " ".join(f"other{i}" for i in range(4000))
    half = " ".join(words[:2000]) + " " + " ".join(f"x{i}" for i in range(2000))
    pairs = [(part, LONG), (LONG, part), (other, LONG), (half, LONG), ("", ""), ("", LONG), (None, None)]
    got = _compare(spark, pairs, fp.containment)
    assert got[0] == 1 and got[2] == 0 and got[4:] == [1, 0, 1]
    assert got[1] == pytest.approx(4000 / N_RUNS, abs=0.05)
    assert got[3] == pytest.approx(0.5, abs=0.12)
    assert _compare(spark, pairs[:3], fp.likeness) == [1, 1, 0]


def test_short_texts_are_compared_whole(spark):
    a, b = " ".join(WORDS), " ".join(WORDS[:10] + ["new"] * 5)
    assert _compare(spark, [(a, b)], fp.likeness) == [pytest.approx(6 / 11)]


def test_merging_equals_the_fingerprint_of_all_runs(spark):
    texts = [t for _, t in ODD if t]
    rows = spark.createDataFrame([(t, u) for t in texts for u in texts], "a string, b string")
    a, b = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    both = rows.select(fp.merged(a, b).alias("ab"), fp.merged(b, a).alias("ba"), a.alias("a"),
                       b.alias("b"), fp.merged(fp.merged(a, b), a).alias("again")).collect()
    for r in both:
        assert r.ab == r.ba == r.again
        smallest = sorted({*r.a, *r.b})
        below = [h for h in smallest if h <= fp.LIMIT]
        assert r.ab == (below if len(below) >= fp.LEAST else smallest[:fp.LEAST])
