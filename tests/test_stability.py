"""Results that must not depend on partitions, table growth or the clock."""

from pathlib import Path

from pyspark.sql import functions as F

from tidemark.operators.compounds import ordered_sum
from tidemark.operators.delivery import global_rank
from tidemark.operators.joins import bounded_broadcast
from tidemark.sources import sinks


def test_ranking_keeps_rows_with_other_columns(spark):
    rows = spark.range(20_000).select((F.col("id") % 50).alias("k"),
                                      F.xxhash64("id").alias("payload"))
    ranked = global_rank(rows, [F.col("k")]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 20_001))
    assert len({r.payload for r in ranked}) == 20_000
    by_rank = [r.k for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank)


def test_a_lookup_that_grew_is_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "lookup")

    def hinted():
        plan = bounded_broadcast(spark.read.schema("id long").parquet(path), 100)
        return "ResolvedHint" in plan._jdf.queryExecution().analyzed().toString()

    spark.range(10).write.parquet(path)
    assert hinted()
    spark.range(1000).write.mode("append").parquet(path)
    assert not hinted()


def test_sums_do_not_depend_on_row_order(spark):
    values = [0.1 * i + 1e9 * (i % 3) for i in range(200)] + [None]
    sums = set()
    for rows in (values, values[::-1], sorted(values, key=repr)):
        df = spark.createDataFrame([(v,) for v in rows], "v double").repartition(7)
        sums.add(df.agg(ordered_sum(F.col("v"))).first()[0])
    assert len(sums) == 1
    assert spark.createDataFrame([(None,)], "v double").agg(ordered_sum(F.col("v"))).first()[0] is None


def test_written_delivery_has_blanks_last(spark, tmp_path):
    names = ("station", "sample_date", "fraction", "parameter_id", "lq", "result", "unit_id")
    rows = [("", "01/02/2024", "", "7"), ("S2", "", "", "7"), ("S2", "03/01/2024", "", "10"),
            ("S2", "03/01/2024", "EB", "9"), ("S1", "05/01/2024", "", "9"), ("S2", "03/01/2024", "", "9")]
    df = spark.createDataFrame([(*r, "=", "1.0000", "u", 1) for r in rows],
                               ", ".join(f"{n} string" for n in names) + ", block int")
    path = sinks.write_delivery(df, str(tmp_path / "out"))
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(path).glob("part-*")))
    header, *lines = text.splitlines()
    assert header.startswith("\ufeffUnieke identiticatie meetpunt;") and text.count("\ufeff") == 1
    written = spark.createDataFrame([(x,) for x in lines], "line string").count()
    assert written == len(rows)
    read = [tuple(x.split(";")) for x in lines]
    stations = [next(s for s in ("S1", "S2", "") if s in r) for r in read]
    assert stations == ["S1", "S2", "S2", "S2", "S2", ""]
    assert "EB" in read[1] and "10" in read[3] and "03/01/2024" not in read[4]


def test_the_newest_run_is_current(spark, tmp_path):
    base = str(tmp_path / "runs")
    for i in range(3):
        sinks.publish(spark.range(i, i + 1), base)
    assert [r.id for r in sinks.read_current(spark, base).collect()] == [2]
    ids = [sinks.new_run_id() for _ in range(50)]
    assert ids == sorted(ids)
