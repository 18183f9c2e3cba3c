"""The queries over whole tables against plain Python versions, and on empty tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def bucket(doc_id, n):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_documents_with_benchmark_passages(spark, folder):
    windows = defaultdict(set)
    for item in rows_of(folder, "benchmark"):
        words = WORD.findall((item["text"] or "").translate(LOWER))
        if words and item["item_id"] is not None:
            for i in range(max(1, len(words) - 9)):
                windows[tuple(words[i:i + 10])].add(str(item["item_id"]))
    want = Counter()
    for doc in rows_of(folder):
        words = WORD.findall((doc["text"] or "").translate(LOWER))
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want[doc["doc_id"], len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    got = queries.contaminated_documents(spark, folder).drop("n_near_items")
    assert Counter(map(tuple, got.collect())) == want
    assert any(row[-1] for row in want)


def passes_luhn(digits):
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: max(map(int, s.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)}


def test_personal_data_of_documents(spark, folder):
    want = Counter()
    for doc in rows_of(folder):
        spans = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, valid)) in enumerate(PERSONAL.items())
                 for m in re.finditer(pattern, doc["text"] or "")
                 if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        counts = Counter(s[2] for s in spans)
        want[doc["doc_id"], *(counts[k] for k in PERSONAL), sha(listed)] += 1
    got = queries.document_personal_data(spark, folder).drop("spans", "scores")
    assert Counter(map(tuple, got.collect())) == want


def test_stored_ids_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(str(queries._tokenizer_folder() / "word_bpe_49k.json"))
    want, start = set(), 0
    for doc in sorted(rows_of(folder), key=lambda d: d["doc_id"]):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        want.add((doc["doc_id"], start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert {tuple(r)[:4] for r in queries.stored_tokens(spark, folder).collect()} == want


def test_near_copies_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sets, holders = {}, defaultdict(list)
    for doc in sorted(rows_of(folder), key=lambda d: d["doc_id"]):
        words = SPACED.findall((doc["text"] or "").translate(LOWER))
        own = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets[doc["doc_id"]] = own
        for shingle in own:
            holders[shingle].append(doc["doc_id"])
    shared = Counter((a, b) for ids in holders.values() for i, a in enumerate(ids) for b in ids[i + 1:])
    label = {i: i for i in sets}
    for (a, b), both in shared.items():
        if 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    got = {tuple(r) for r in queries.near_copies(spark, folder).collect()}
    assert got == {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert len(set(label.values())) < len(label)


def test_base_probability_of_documents(spark, folder):
    docs = [(d["doc_id"], [*SPACED.findall((d["text"] or "").translate(LOWER)), None])
            for d in rows_of(folder)]
    counts = Counter(w for i, words in docs if bucket(i, 10) != 0 for w in words)
    n = sum(counts.values())
    want = defaultdict(list)
    for i, words in docs:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        want[i, bucket(i, 10) == 0, len(words), sum(w in counts for w in words), n].append(base)
    got = defaultdict(list)
    for r in queries.text_probabilities(spark, folder).collect():
        got[tuple(r)[:5]].append(r.base_score)
        assert r.score < 0
    assert got.keys() == want.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9) for key in want
               for a, b in zip(sorted(got[key]), sorted(want[key]), strict=True))


def test_predictions_for_documents(spark, folder):
    docs = rows_of(folder)
    texts = defaultdict(set)
    for d in docs:
        texts[d["doc_id"]].add(any(c.isalpha() for c in d["text"] or ""))
    learned = {d["lang"] for d in docs if d["lang"] is not None and bucket(d["doc_id"], 4) != 2}
    languages = queries.document_languages(spark, folder).collect()
    toxic = queries.toxic_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in languages) == Counter(r.doc_id for r in toxic) == Counter(
        d["doc_id"] for d in docs)
    for r in languages:
        assert r.held_out == (bucket(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred in learned | {"und"} and (r.lang_pred != "und") in texts[r.doc_id]
    for r in toxic:
        assert r.held_out == (bucket(r.doc_id, 5) == 0) and 0 <= r.score <= 1
        assert r.predicted == (r.score >= 0.5)


def test_page_texts(spark, folder):
    got = queries.page_texts(spark, folder).collect()
    assert Counter((r.page_id, r.url) for r in got) == Counter(
        (p["page_id"], p["url"]) for p in rows_of(folder, "pages"))
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() for r in got)


@pytest.mark.parametrize("query", [
    queries.page_texts, queries.document_pieces, queries.stored_tokens, queries.exact_copies,
    queries.contaminated_documents, queries.near_copies, queries.document_personal_data,
    queries.toxic_documents, queries.document_languages, queries.text_probabilities,
    queries.filter_interactions], ids=lambda q: q.__name__)
def test_empty_tables(spark, data_root, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        rows = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(rows.slice(0, 0), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
