"""Small document tables made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()
PROSE = " ".join(WORDS)
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(30_000))

# Null, empty and very long texts, a null id, repeated rows, and equal texts under other ids.
ODD = [(1, PROSE), (2, PROSE.upper()), (3, None), (4, ""), (5, " \n\t "), (6, LONG), (7, "one two"),
       (None, "no id here"), (8, "twice the same row"), (8, "twice the same row"), (9, "É ß İ 漢字 ▁x")]


def documents(spark: SparkSession, rows=ODD) -> DataFrame:
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)


def collected(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
