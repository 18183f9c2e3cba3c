"""The whole pipeline on a small folder: what each stage removes, and columns of any name."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import LONG, PROSE, documents
from tidemark.llm import piece_codec
from tidemark.llm.queries import piece_model

EXTRA = ["_id", "_hash", "_check", "row", "text_hash", "component_id", "lang_pred"]


def test_pipeline_keeps_clean_documents_and_their_columns(spark, tmp_path):
    passage = " ".join(f"answer{i}" for i in range(12))
    near = " ".join(f"near{i % 37}{i}" for i in range(200))
    rows = [(1, PROSE), (2, PROSE.upper()), (3, LONG), (4, near), (5, near + " changed"),
            (6, f"Some words before {passage} and after"), (7, "a short clean text"), (8, None)]
    docs = documents(spark, rows).withColumn("lang", F.lit("aa"))
    docs.select("*", *(F.lit(n).alias(n) for n in EXTRA)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id: r for r in out.collect()}
    # 1 repeats 2, 5 nearly repeats 4, 6 holds a benchmark passage, 8 has no language.
    assert sorted(left) == [2, 3, 4, 7]
    assert set(docs.columns + EXTRA) <= set(out.columns)
    assert all(r[n] == n for r in left.values() for n in EXTRA if n != "lang_pred")
    decoded = piece_codec.decode(out, piece_model()).collect()
    assert all(r.decoded == dict(rows)[r.doc_id] for r in decoded)
