"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents only, so the words of the training texts get labels first: a
word counts as toxic where it stands in a toxic document and its form, or the beginning of
its form, is found in toxic documents too often for chance.  The field learns from
these words how strong that evidence has to be and how toxic words follow each other.
Forward-backward marginals then give each word of any text its probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.session import materialize

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6)
MAX_WORDS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence`` of word forms, and the weights of the field.

    ``node`` weighs a constant and the evidence of a word.  ``steps[i, j]`` is the factor
    of state j after state i, and ``start`` that of the toxic state for a first word.
    ``scale`` turns the log odds that a document has a toxic word into those of its label.
    """

    evidence: dict[str, float]
    node: np.ndarray
    steps: np.ndarray
    start: float
    scale: tuple[float, float] = (1.0, 0.0)

    def word_evidence(self, word: str) -> float:
        found = self.evidence.get
        return max(found(word + "$", 0.0), *(found(word[:n], 0.0) for n in STEMS))


def _forms(text: Column) -> Column:
    """The distinct words of a text, each ended by $, and their beginnings."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    ended = F.transform(words, lambda w: F.concat(w, F.lit("$")))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n),
                         lambda w, n=n: F.substring(w, 1, n)) for n in STEMS]
    return F.array_distinct(F.concat(ended, *stems))


def _messages(node: np.ndarray, first: np.ndarray, steps: np.ndarray,
              start: tuple[float, float]) -> np.ndarray:
    """Toxic over clean message of every word, each passed on from the word before.

    ``node`` is the toxic over clean factor of a word, ``first`` marks the words that begin
    a document.  The row of words is cut into columns of equal length that advance
    together: once to find what a whole column does to its input, once with that input.
    """
    n = len(node)
    rows = int(np.ceil(np.sqrt(n) / 4))
    width = -(-n // rows)
    x = np.ones(rows * width)
    x[:n] = node
    new = np.zeros(rows * width, bool)
    new[:n] = first
    x, new = x.reshape(width, rows).T.copy(), new.reshape(width, rows).T.copy()
    # to_0 and to_1 hold the factors from state 0 and from state 1.
    to_0 = np.where(new[:, None], start[0], steps[:, 0][None, :, None])
    to_1 = np.where(new[:, None], start[1], steps[:, 1][None, :, None]) * x[:, None]
    total = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, width)).copy()
    for a, b in zip(to_0, to_1):
        total = np.stack([a[0] * total[0] + a[1] * total[1], b[0] * total[0] + b[1] * total[1]])
        total /= total.sum(axis=(0, 1))
    share, inputs = 0.0, []
    for (from_0, from_1), (into_0, into_1) in total.transpose(2, 0, 1).tolist():
        inputs.append(share)
        clean, toxic = from_0 * (1 - share) + from_1 * share, into_0 * (1 - share) + into_1 * share
        share = toxic / (clean + toxic)
    state = np.stack([1 - np.array(inputs), np.array(inputs)])
    out = np.empty((rows, width))
    for i, (a, b) in enumerate(zip(to_0, to_1)):
        state = np.stack([a[0] * state[0] + a[1] * state[1], b[0] * state[0] + b[1] * state[1]])
        state /= state.sum(axis=0)
        out[i] = state[1] / np.maximum(state[0], 1e-300)
    return out.T.ravel()[:n]


def _both_ways(node, first, steps, start):
    """Messages of each word from its start and from its end, its own factor in both."""
    last = np.append(first[1:], True)
    ahead = _messages(node, first, steps, (1.0, start))
    back = _messages(node[::-1], last[::-1], steps.T, (1.0, 1.0))[::-1]
    return ahead, back


def marginals(model: ToxicityModel, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for every word of a row of documents."""
    if not len(evidence):
        return np.zeros(0)
    node = np.exp(model.node[0] + model.node[1] * evidence)
    ahead, back = _both_ways(node, first, model.steps, model.start)
    odds = ahead * back / node
    return odds / (1 + odds)


def document_odds(p: np.ndarray, evidence: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log odds that a document has a toxic word, from its words' probabilities.

    Words without evidence don't count, or any long text would seem to have one.  ``ends``
    has the limits of the documents; those without such words get the lowest value.
    """
    p = np.where(evidence > 0, np.minimum(p, 1 - 1e-12), 0)
    none = np.concatenate([[0.0], np.cumsum(np.log1p(-p))])
    clean = none[ends[1:]] - none[ends[:-1]]
    return np.log(np.maximum(-np.expm1(clean), 1e-6)) - clean


def fit_scale(odds: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> tuple[float, float]:
    """Logistic regression of document labels on ``odds`` with a mild pull to (1, 0)."""
    x, w = np.stack([odds, np.ones(len(odds))], 1), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * (w - [1.0, 0.0])
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), slope)
        w = w + np.clip(step, -1, 1)
    return float(w[0]), float(w[1])


def fit_field(evidence: np.ndarray, first: np.ndarray, toxic: np.ndarray,
              rounds: int = 100, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights that maximise the likelihood of the word labels ``toxic`` (gradient ascent).

    Returns the node weights, the step factors and the start factor.
    """
    w = np.array([-2.0, 1.0, 0.0, 0.0, 0.0, 0.0])  # constant, evidence, 0-1, 1-0, 1-1, start
    y = toxic.astype(float)
    inner = ~first[1:]
    truth = np.array([y.sum(), y @ evidence, ((1 - y[:-1]) * y[1:])[inner].sum(),
                      (y[:-1] * (1 - y[1:]))[inner].sum(), (y[:-1] * y[1:])[inner].sum(),
                      y[first].sum()])
    speed, square = np.zeros(6), np.zeros(6)
    for i in range(1, rounds + 1):
        node = np.exp(np.clip(w[0] + w[1] * evidence, -50, 50))
        steps, start = np.exp([[0.0, w[2]], [w[3], w[4]]]), np.exp(w[5])
        ahead, back = _both_ways(node, first, steps, start)
        p = ahead * back / node
        p /= 1 + p
        a, b = ahead[:-1][inner], back[1:][inner]
        pair = np.array([np.ones(len(a)), steps[0, 1] * b, a * steps[1, 0], a * steps[1, 1] * b])
        pair /= pair.sum(axis=0)
        found = np.array([p.sum(), p @ evidence, *pair[1:].sum(axis=1), p[first].sum()])
        slope = (truth - found) / max(1.0, y.sum()) - decay * w
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w = w + 0.15 * (speed / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return w[:2], np.exp([[0.0, w[2]], [w[3], w[4]]]), float(np.exp(w[5]))


def _telling_forms(counts: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """``form, odds`` of the forms that toxic texts have too often for chance.

    ``counts`` has ``form, n1, n0``: the toxic and other texts with the form.  Their
    likelihood at the form's own share of toxic texts is set against that at the overall
    share.  The ratio must exceed the number of forms that occur as often or more, so that
    less than one of these is expected to pass by chance, however few or many labels there
    are.
    """
    n = F.col("n1") + F.col("n0")
    overall = n_toxic / (n_toxic + n_clean)
    gain = (F.col("n1") * F.log(F.col("n1") / n / overall)
            + F.when(F.col("n0") > 0, F.col("n0") * F.log(F.col("n0") / n / (1 - overall))).otherwise(0))
    by_size = counts.groupBy(n.alias("size")).count()
    # One row for each number of texts, so the running total is small.
    frequent = by_size.select("size", F.sum("count").over(Window.orderBy(F.desc("size"))).alias("rivals"))
    odds = F.log((F.col("n1") + 0.1) / (n_toxic + 1)) - F.log((F.col("n0") + 0.1) / (n_clean + 1))
    return (counts.where("n1 > 0").withColumn("size", n).join(F.broadcast(frequent), "size")
            .where(gain > F.log("rivals")).select("form", odds.alias("odds")).where("odds > 2"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", fit_rows: int = 20_000, field_rows: int = 1_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0.

    About ``fit_rows`` labels are drawn by a hash of the id, or all if there are fewer.
    Word forms are counted over the distinct texts of these documents, and the driver gets
    all that tell toxic texts apart.  The field is fitted to the words of about
    ``field_rows`` texts.  These bounds hold however many labels there are.  Null ids, texts
    and labels are left out.  If no word tells toxic texts apart, because labels are missing
    or too few, every text gets the share of toxic labels as its score.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).dropna()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, fit_rows / max(1, marks.count())))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = materialize(rows.join(F.broadcast(marks.where(drawn)), "id").drop("id")
                         .dropDuplicates(["text"]))
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    share = n_toxic / (n_toxic + n_clean + 1)
    model = ToxicityModel({}, np.array([-4.0, 1.0]), np.ones((2, 2)), 1.0,
                          (0.0, float(np.log(max(share, 1e-6) / (1 - share)))))
    if not n_toxic or not n_clean:
        return model
    counts = (sample.select("toxic", F.explode(_forms(F.col("text"))).alias("form"))
              .groupBy("form").agg(F.count_if(F.col("toxic") == 1).alias("n1"),
                                   F.count_if(F.col("toxic") == 0).alias("n0")))
    model = replace(model, evidence=dict(
        (r.form, r.odds) for r in _telling_forms(counts, n_toxic, n_clean).collect()))
    share = int(1_000_000 * min(1.0, field_rows / max(1, sum(sizes.values()))))
    texts = sample.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).toPandas()
    evidence, first, toxic, ends = [], [], [], [0]
    for label, text in zip(texts["toxic"], texts["text"]):
        own = [model.word_evidence(w) for w in WORD.findall(text.lower())]
        evidence += own
        first += [i == 0 for i in range(len(own))]
        toxic += [label == 1 and e > 0 for e in own]
        ends.append(len(evidence))
    if not any(toxic):
        return model
    evidence, first = np.array(evidence), np.array(first)
    model = ToxicityModel(model.evidence, *fit_field(evidence, first, np.array(toxic)))
    odds = document_odds(marginals(model, evidence, first), evidence, np.array(ends))
    return replace(model, scale=fit_scale(odds, texts["toxic"].to_numpy(float)))


class _Evidence(dict):
    """Evidence of single words, looked up in the model when first asked for."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = value = self.model.word_evidence(word)
        return value


def _spans(text: str, p: np.ndarray) -> list[dict]:
    found = [m.span() for m in WORD.finditer(text)]
    if len(found) != len(p):  # lower-casing has changed the words, as it can for some letters
        return []
    return [{"start": found[i][0], "end": found[i][1]} for i in np.flatnonzero(p >= 0.5)]


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_score`` and ``toxic_spans``, from the whole text.

    The score, from 0 to 1, is the probability that the document would be labelled toxic.
    The spans are the words that are toxic with a probability of one half or more, in
    characters, end exclusive.  Null texts and texts without words get a score near 0 and no
    spans.  Existing columns of these names are replaced.
    """
    names = ["toxic_score", "toxic_spans"]
    rows = docs.drop(*names)
    place = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = _Evidence(shared.value)
        for batch in batches:
            for start, texts in text_slices(batch.column(place).to_pylist()):
                words = [WORD.findall(t.lower()) for t in texts]
                ends = np.cumsum([0] + [len(w) for w in words])
                found = np.fromiter((evidence[w] for own in words for w in own), float, ends[-1])
                first = np.zeros(len(found), bool)
                first[ends[:-1][ends[:-1] < ends[1:]]] = True
                p = marginals(shared.value, found, first)
                slope, offset = shared.value.scale
                scores = 1 / (1 + np.exp(-np.clip(
                    slope * document_odds(p, found, ends) + offset, -30, 30)))
                toxic = np.concatenate([[0], np.cumsum(p >= 0.5)])
                spans = [_spans(t, p[a:b]) if toxic[b] > toxic[a] else []
                         for t, a, b in zip(texts, ends, ends[1:])]
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array(spans, span_type)],
                    names=[*part.schema.names, *names])

    schema = rows.limit(0).withColumns({
        "toxic_score": F.lit(0.0),
        "toxic_spans": F.expr("CAST(array() AS array<struct<start: int, end: int>>)")}).schema
    return rows.mapInArrow(add, schema)
