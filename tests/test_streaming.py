"""Streaming ingestion of extract files equals the batch job on the same rows."""

import collections

from pyspark.sql import functions as F

from tidemark.operators import harmonize
from tidemark.sources.tables import Tables
from tidemark.streaming.ingest import resolve_staged, start_ingest


def test_stream_ingest_then_resolve_equals_batch(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    tables = Tables(spark, small)
    extracts = tmp_path / "extracts"
    m = tables.measurements
    # Two deliveries of the export: the extracts of the earliest year, then the rest.
    first_year = F.col("extract_name").contains(
        m.select(F.min(F.regexp_extract("extract_name", r"([0-9]{4})", 1))).first()[0])
    m.where(first_year).write.parquet(str(extracts / "a"))
    m.where(~first_year).write.parquet(str(extracts / "b"))
    for part in ("a", "b"):
        for f in (extracts / part).glob("*.parquet"):
            f.rename(extracts / f"{part}-{f.name}")
    query = start_ingest(spark, str(extracts), tables, str(tmp_path / "staged"),
                         str(tmp_path / "checkpoint"))
    query.awaitTermination(300)
    streamed = resolve_staged(spark, str(tmp_path / "staged")).collect()
    batch = harmonize.harmonize(m, tables.parameter_map, tables.station_map,
                                tables.fraction_map).collect()
    assert collections.Counter(streamed) == collections.Counter(batch)
    again = start_ingest(spark, str(extracts), tables, str(tmp_path / "staged"),
                         str(tmp_path / "checkpoint"))
    again.awaitTermination(300)
    assert spark.read.parquet(str(tmp_path / "staged")).count() == sum(
        1 for _ in harmonize.accepted_rows(harmonize.mapped_rows(
            m, tables.parameter_map, tables.station_map, tables.fraction_map)).collect())
