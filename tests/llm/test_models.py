"""Learned models: held-out accuracy on made-up texts, and brute-force versions of their sums."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from tidemark.llm import language_id, ngram_model, toxicity

# Two invented languages, told apart by their syllables.
SYLLABLES = {"aa": "ka lo mi ta re".split(), "bb": "sch urn zup elf ogt".split()}


def _text(draw, lang, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def languages(spark):
    draw = random.Random(1)
    rows = [(i, _text(draw, lang or "aa"), lang, None, None)
            for i, lang in enumerate(["aa", "bb", None] * 40)]
    return language_id.train(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"))


def test_languages_of_new_texts(spark, languages):
    draw = random.Random(2)
    rows = [(i, _text(draw, "aa" if i % 2 else "bb")) for i in range(60)]
    rows += [(100, _text(draw, "aa", 30) + " " + _text(draw, "bb", 12))]
    got = {r.doc_id: r for r in language_id.identify(documents(spark, rows), languages).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(60))
    assert got[100].lang_pred == "aa" and 0.6 < got[100].lang_score < 0.8


@pytest.mark.parametrize("n", [2, 3, 4])
def test_equal_shares_of_languages_come_to_an_end(n):
    # One word of each language, beside a text in the last language only.
    likelihood = np.hstack([np.eye(n), np.eye(n)[:, -1:]]).astype(np.float32)
    share = language_id.mixture(likelihood, np.array([0, n]), np.array([n, 1]))
    assert np.allclose(share.sum(axis=0), 1) and share[-1, 1] == 1


def test_a_text_half_in_each_of_two_languages(spark, languages):
    rows = [(1, "kalomitarekalomitare schurnzupelfogtschurn")]
    got = language_id.identify(documents(spark, rows), languages).first()
    assert got.lang_pred in SYLLABLES and got.lang_score == 0.5


def test_languages_of_odd_rows(spark, languages):
    docs = documents(spark).withColumnRenamed("source", "lang_pred")  # a clashing name
    got = {r.doc_id: r for r in language_id.identify(docs, languages).collect()}
    assert len(got) == len(ODD) - 1
    assert [(got[i].lang_pred, got[i].lang_score) for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert language_id.keep_identified(docs, languages).columns == docs.columns


def test_a_model_without_languages(spark):
    model = language_id.train(documents(spark))
    assert {r.lang_pred for r in language_id.identify(documents(spark), model).collect()} == {"und"}


def test_word_marginals_match_single_steps():
    draw = np.random.default_rng(4)
    n, steps, start = 700, np.array([[1.0, 0.2], [0.6, 0.9]]), 0.3
    evidence, first = draw.normal(0, 2, n), draw.random(n) < 0.02
    first[0] = True
    model = toxicity.ToxicityModel({}, np.array([-1.0, 1.0]), steps, start)
    node = np.exp(-1 + evidence)
    ahead, back = np.zeros((n, 2)), np.ones((n, 2))
    for i in range(n):
        ahead[i] = ([1, start] if first[i] else ahead[i - 1] @ steps) * np.array([1, node[i]])
        ahead[i] /= ahead[i].sum()
    for i in range(n - 2, -1, -1):
        if not first[i + 1]:
            back[i] = steps @ (back[i + 1] * [1, node[i + 1]])
            back[i] /= back[i].sum()
    both = ahead * back
    assert np.allclose(toxicity.marginals(model, evidence, first), both[:, 1] / both.sum(axis=1))


def test_toxic_words_and_spans(spark):
    draw = random.Random(6)
    rude = ["grubble", "snotwort"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        words = _text(draw, "aa", 30).split()
        if i % 4 == 0:
            words[5] = draw.choice(rude)
            words[20] = draw.choice(rude)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels.where("doc_id < 300"))
    got = {r.doc_id: r for r in toxicity.score(documents(spark, rows + [
        (1000, None), (1001, "")]), model).collect()}
    for i in range(300, 400):
        assert (got[i].toxic_score >= 0.5) == (i % 4 == 0)
    found = [rows[300][1][s.start:s.end] for s in got[300].toxic_spans]
    assert len(found) == 2 and set(found) <= set(rude)
    assert got[1000].toxic_score < 0.5 and got[1001].toxic_spans == []


@pytest.mark.parametrize("n_toxic", [0, 1, 10])
def test_few_toxic_labels(spark, n_toxic):
    draw = random.Random(7)
    texts = [_text(draw, "aa", draw.choice([5, 60])) for _ in range(80)]
    # A made-up insult stands in each toxic text.
    rows = [(i, t + " grubble" * (i < n_toxic)) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i < n_toxic)) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels)
    new = [(0, _text(draw, "aa", 5000)), (1, _text(draw, "aa", 3)), (2, "ka lo grubble mi")]
    long, short, toxic = [r.toxic_score for r in toxicity.score(documents(spark, new), model)
                          .orderBy("doc_id").collect()]
    assert long < 0.5 and short < 0.5 and (toxic >= 0.5) == (n_toxic == 10)
    if n_toxic < 10:
        assert long == short == toxic == pytest.approx(n_toxic / 81, abs=1e-5)


def test_toxicity_without_labels_or_texts(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents(spark), none)
    assert all(r.toxic_score < 0.01 for r in toxicity.score(documents(spark), model).collect())
    assert toxicity.score(documents(spark, []), model).count() == 0


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(8)
    return [" ".join(draw.choices("a b c d e f".split(), [9, 5, 3, 2, 1, 1], k=12)) for _ in range(60)]


def _plain_model(texts):
    """Probability of a word after two others, and the vocabulary, without any tables."""
    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        row = ["<s>", "<s>", *text.lower().split(), None]
        for i in range(2, len(row)):
            for size in range(3):
                counts[size][tuple(row[i - size:i + 1])] += 1
    total = sum(counts[0].values()) + 0.1 * (len(counts[0]) + 1)
    kept, after = [], {}
    for grams in counts:
        seen = Counter(grams.values())
        kept.append({g: n * min(1, (n + 1) * seen[n + 1] / (n * seen[n]))
                     if n <= 5 and seen[n + 1] else n for g, n in grams.items()})
        for g in grams:
            after.setdefault(g[:-1], []).append(g[-1])

    @cache
    def weight(history):
        low = sum(p(history[1:], w) for w in after[history])
        return (1 - sum(p(history, w) for w in after[history])) / (1 - low)

    @cache
    def times(history):
        return sum(counts[len(history)][*history, w] for w in after[history])

    def p(history, word):
        if not history:
            return (counts[0][word,] + 0.1) / total
        if (*history, word) in kept[len(history)]:
            return kept[len(history)][*history, word] / (times(history) + 1)
        return p(history[1:], word) * (weight(history) if history in after else 1)

    return p, [g[0] for g in counts[0]]


def _plain_score(p, text):
    row = ["<s>", "<s>", *(text or "").lower().split(), None]
    return sum(math.log10(p(tuple(row[i - 2:i]), row[i])) for i in range(2, len(row)))


def test_scores_match_a_plain_model_that_adds_up_to_one(spark, corpus):
    p, words = _plain_model(corpus)
    for before in (("<s>", "<s>"), ("<s>", "a"), ("a", "b"), ("f", "e"), ("unseen", "a")):
        # A word never seen stands for all of them.
        assert math.isclose(sum(p(before, w) for w in [*words, "zzz"]), 1, rel_tol=1e-9)
    model = ngram_model.train(documents(spark, list(enumerate(corpus))))
    rows = [*enumerate(corpus[:5]), (10, "f f f e e f"), (11, "a zzz b a"), (12, None), (13, "e")]
    for r in ngram_model.score(documents(spark, rows), model).collect():
        assert math.isclose(r.score, _plain_score(p, dict(rows)[r.doc_id]), rel_tol=1e-9)


def test_rare_ngrams_of_a_large_corpus_keep_their_probability(spark):
    texts = ["a b c d " * 50_000] * 3 + ["x y z", "x b", "y c"]
    p, _ = _plain_model(texts)
    model = ngram_model.train(documents(spark, list(enumerate(texts))))
    got = ngram_model.score(documents(spark, [(1, "x y z")]), model).first()
    assert math.isclose(got.score, _plain_score(p, "x y z"), rel_tol=1e-9)


def test_ngrams_are_stored_compactly(spark, monkeypatch):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(draw.choices(words, k=500))) for i in range(200)]
    sent, materialize = [], ngram_model.materialize

    def stored(df):
        out = materialize(df)
        sent.append(out.select(*(F.octet_length(c) for c, kind in out.dtypes if kind == "binary")))
        return out

    monkeypatch.setattr(ngram_model, "materialize", stored)
    scores = ngram_model.score_all(documents(spark, rows), F.col("doc_id") % 10 != 0)
    assert scores.count() == 200
    # Nearly all 100,000 trigrams differ; as rows of numbers they would take 32 bytes each.
    assert sum(sum(x or 0 for r in df.collect() for x in r) for df in sent) < 12 * 100_000


def test_blocks_share_their_counts(spark, corpus, monkeypatch):
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", 1)
    p, _ = _plain_model(corpus[10:])
    for r in ngram_model.score_all(documents(spark, list(enumerate(corpus))).repartition(7),
                                   F.col("doc_id") >= 10).collect():
        assert math.isclose(r.score, _plain_score(p, corpus[r.doc_id]), rel_tol=1e-9)
        assert r.train_tokens == 50 * 13


def test_text_scores(spark, corpus):
    model = ngram_model.train(documents(spark, list(enumerate(corpus))))
    counts = Counter(w for text in corpus for w in [*text.split(), None])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    rows = [(1, "a b F zzz"), (2, None), (3, ""), (4, "a f"), (4, "a f"), (None, "c")]
    got = ngram_model.score(documents(spark, rows), model).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        want = sum(math.log10((counts[w] + 0.1) / total) for w in words)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.score < 0
