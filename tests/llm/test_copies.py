"""Exact copies, near copies and benchmark passages against plain Python versions."""

import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import LONG, ODD, PROSE, WORDS, collected, documents
from tidemark.llm import decontaminate, exact_dedup, near_dedup, queries


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_exact_copies_match_the_reference_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = sorted(con.sql(queries.EXACT_COPIES_SQL).fetchall(), key=repr)
    assert collected(queries.exact_copies(spark, folder)) == want


def test_exact_copies_of_odd_rows(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.label_copies(documents(spark)).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True),
            (None, None, 1, True), (8, 8, 2, True)} <= got
    left = exact_dedup.drop_copies(documents(spark))
    assert left.columns == documents(spark).columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 4, 5, 6, 7, 8, 9]


def test_copies_of_an_empty_table(spark):
    none = documents(spark, [])
    assert exact_dedup.label_copies(none).count() == 0
    assert near_dedup.label_groups(none).count() == 0
    assert decontaminate.label_contaminated(
        none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def _groups(rows, threshold):
    """Smallest linked id of each document, comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= threshold * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_match_all_pairs(spark):
    # A chain: each text differs from the next by two words, so its ends are not alike.
    base = [f"{WORDS[i % 15]}{i}" for i in range(300)]
    rows = [(i, t) for i, t in ODD if i is not None]
    for step in range(12):
        base[step * 20 + 5] = f"new{step}"
        base[step * 20 + 12] = f"more{step}"
        rows.append((100 + step, " ".join(base)))
    rows += [(200 + i, " ".join(reversed(base))) for i in range(40)]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_dedup.label_groups(documents(spark, rows), threshold=85).collect()}
    assert got == _groups(rows, 85)


def test_near_copies_in_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 7)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:50 + i] + [f"x{i}"] + words[50 + i:])) for i in range(40)]
    got = near_dedup.label_groups(documents(spark, rows), threshold=85).collect()
    assert {r.component_id for r in got} == {0}
    assert [r.doc_id for r in got if r.kept] == [0]


def _pair_at_threshold(name):
    """Two texts that share 40 of 50 shingles."""
    words = [f"{name}x{i}" for i in range(54)]
    return " ".join(words[:49]), " ".join(words[:44] + words[49:])


def test_pairs_at_the_threshold_become_candidates(spark):
    # Pairs that agree in none of the first 64 registers' bands.
    rows = [(10 * i + j, text) for i, name in enumerate((5326, 5970, 6178, 21711, 27197))
            for j, text in enumerate(_pair_at_threshold(name))]
    got = near_dedup.label_groups(documents(spark, rows), threshold=80).collect()
    assert all(r.component_id == r.doc_id // 10 * 10 for r in got) and len(got) == 10


@pytest.mark.parametrize("name", [853, 3682, 16437])
def test_pairs_with_a_low_estimate_are_compared(name):
    texts = [*_pair_at_threshold(name), *(_pair_at_threshold(f"other{i}")[0] for i in range(6))]
    rows = near_dedup.registers(near_dedup.shingle_sets(texts))
    tile = pa.table({"node": list(range(8)), "side": [2] * 8, "text": texts,
                     "registers": [r.tobytes() for r in rows]})
    assert near_dedup._links(80)(tile).to_pylist() == [{"a": 0, "b": 1}]


def test_near_copies_without_id_stay(spark):
    left = near_dedup.drop_near_copies(documents(spark, [(None, PROSE), (1, PROSE), (2, PROSE)]))
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1]


def test_benchmark_passages(spark):
    items = spark.createDataFrame(
        [(1, PROSE), (2, "Short item, here"), (3, None), (4, ""), (5, " ".join(WORDS[3:14]))],
        "item_id long, text string")
    rows = [(10, f"start {PROSE.upper()}, end"), (11, "a short-item here. short item"), (12, LONG),
            (13, None), (14, " ".join(WORDS[:9])), (15, " ".join(WORDS[:6] + ["odd"] + WORDS[6:11]))]
    got = {r.doc_id: r for r in decontaminate.label_contaminated(documents(spark, rows),
                                                                 items).collect()}
    assert (got[10].n_words, got[10].n_hit, got[10].item_ids) == (17, 15, ["1", "5"])
    assert (got[11].n_hit, got[11].item_ids) == (3, ["2"])
    assert [got[i].n_hit for i in (12, 13, 14, 15)] == [0, 0, 0, 0]
    assert got[15].near_ids == ["1"]
    left = decontaminate.drop_contaminated(documents(spark, rows), items)
    assert sorted(r.doc_id for r in left.collect()) == [12, 13, 14, 15]


def test_dropping_rows_keeps_columns_of_any_name(spark):
    # Names that a join inside the operators might use itself.
    names = ["_id", "_sha", "_check", "_hash", "id", "hash", "row", "text_hash", "check", "content"]
    far = " ".join(f"other{i}" for i in range(30))
    rows = [(1, PROSE), (2, PROSE), (3, far), (None, "no id"), (4, None)]
    docs = documents(spark, rows).select("*", *(F.lit(n).alias(n) for n in names))
    items = spark.createDataFrame([(1, far)], "item_id long, text string")
    for left, kept in [(exact_dedup.drop_copies(docs), {2, 3, 4, None}),
                       (near_dedup.drop_near_copies(docs), {1, 3, 4, None}),
                       (decontaminate.drop_contaminated(docs, items), {1, 2, 4, None})]:
        assert left.columns == docs.columns
        got = left.collect()
        assert {r.doc_id for r in got} == kept and len(got) == 4
        assert all(r[n] == n for r in got for n in names)
