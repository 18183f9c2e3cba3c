"""Filter audit: the query against its SQL, repeated texts and odd rows by hand."""

import duckdb
import pytest

from tests.llm.rows import PROSE, collected, documents
from tidemark.llm import filter_audit, queries

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_filter_interactions_match_the_reference_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.sql(queries.FILTER_INTERACTIONS_SQL)
    got = queries.filter_interactions(spark, folder)
    assert got.columns == want.columns
    assert collected(got) == sorted(want.fetchall(), key=repr)


def test_flags_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, long), (9, long), (2, long.upper()), (3, None), (4, ""), (7, PROSE + " #"),
            (8, "aa " * 60), (8, "aa " * 60), (None, long), (None, None)]
    docs = documents(spark, rows).withColumnRenamed("lang", "failed").withColumnRenamed("n_chars", "bucket")
    got = collected(filter_audit.flag_documents(docs).select("doc_id", "part", "failed"))
    # The repeated row 8 is no copy of itself, and rows without an id are never copies.
    assert got == sorted([(5, "", ""), (9, "", "E"), (2, "", "C"), (3, "", "A"), (4, "", "AE"),
                          (7, "", "AD"), (8, "", "B"), (8, "", "B"), (None, "", ""),
                          (None, "", "A")], key=repr)


def test_a_full_bloom_filter_loses_no_repeat(spark):
    texts = spark.range(5000).selectExpr("id AS doc_id", "xxhash64(id % 4000) AS text_hash")
    kept = {r.doc_id for r in filter_audit.possible_repeats(texts, 1).collect()}
    assert {*range(1000), *range(4000, 5000)} <= kept
    sized = filter_audit.possible_repeats(texts, 5000).count()
    assert 2000 <= sized < 2300


def test_labels_and_empty_tables(spark):
    flags = filter_audit.flag_documents(documents(spark, [(1, "x"), (2, "x"), (3, "y &")]))
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (3, 0, 1), (None, 1, 1), (9, 1, 1)], LABELS)
    assert collected(filter_audit.count_failures(flags, labels)) == [
        ("", "A", 1, 1, 1), ("", "AD", 1, 0, 1), ("", "AE", 1, 0, 0)]
    none = filter_audit.flag_documents(documents(spark, []))
    assert filter_audit.audit_orders(filter_audit.count_failures(none, labels)).count() == 0
