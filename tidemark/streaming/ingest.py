"""Incremental ingestion of extract files with Structured Streaming.

Exports arrive as files through the year.  The row-level stages of the
yearly job (the three code lookups, the method and quality filter and the
typing of values) need no state, so they run on each new file as it lands:
a file-source stream joined to the static mapping tables, written to a
staging table with exactly-once file-sink semantics.  Case resolution needs
every row of a case, so it runs as a batch aggregate over the staging
table when the delivery is built (``staged_year_delivery``).  Cases are
resolved by quality code and row number, not by arrival, so the delivery
built after any sequence of ingests equals the batch job on the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import harmonize, quality
from tidemark.sources import schemas
from tidemark.sources.tables import Tables

STAGED_COLUMNS = harmonize.HARMONIZED_COLUMNS + ("source_file",)


def accepted_stream(spark: SparkSession, extracts_dir: str, tables: Tables,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Mapped, accepted rows of every extract file that appears under ``extracts_dir``."""
    reader = spark.readStream.schema(schemas.MEASUREMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(extracts_dir).withColumn("source_file", F.col("_metadata.file_name"))
    mapped = harmonize.mapped_rows(raw, tables.parameter_map, tables.station_map,
                                   tables.fraction_map, keep=("source_file",))
    return harmonize.accepted_rows(mapped).select(*STAGED_COLUMNS)


def start_ingest(spark: SparkSession, extracts_dir: str, tables: Tables, staged_path: str,
                 checkpoint_path: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage accepted rows of new extract files; returns the running query.

    With ``available_now`` the query processes every file present and stops,
    which suits a scheduled run; otherwise it keeps watching the folder.
    The checkpoint records which files were ingested, so a restart after a
    failure neither skips nor repeats a file.
    """
    rows = accepted_stream(spark, extracts_dir, tables, max_files_per_trigger)
    writer = (rows.writeStream.format("parquet").option("path", staged_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def resolve_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """One best row per case over everything staged so far."""
    staged = spark.read.parquet(staged_path).select(*harmonize.HARMONIZED_COLUMNS)
    return quality.resolve_cases(staged).select(*harmonize.HARMONIZED_COLUMNS)


def staged_year_delivery(spark: SparkSession, staged_path: str, tables: Tables,
                         year: int) -> DataFrame:
    """The year's delivery blocks from every row staged so far.

    The staged rows are resolved to cases, kept for the reporting year by
    sample date and completed with compounds, the lab feed, manual
    assessments and ``NM`` rows, exactly as the batch yearly job does.
    """
    from tidemark.plans.yearly import blocks_from_resolved
    resolved = quality.year_filter(resolve_staged(spark, staged_path), year, "sample_date")
    return blocks_from_resolved(tables, year, resolved)
