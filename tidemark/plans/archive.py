"""The archive of current observations, built from a stream of extract files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.sqltext import st
from tidemark.session import shared_dir
from tidemark.streaming.archive import CODES, read_archive, start_archiving


def observation_archive(spark: SparkSession, base_dir: str, archive: str | None = None,
                        year: int | None = None) -> DataFrame:
    """One current version of every observation, after archiving all extracts in ``base_dir``.

    Run again with the same ``archive`` it adds the extract files that arrived since.  By
    default a new archive is made in the shared folder.
    """
    archive = archive or f"{shared_dir(spark)}/tidemark/archive/{uuid.uuid4().hex}"
    # A pattern, as a stream can't watch a path that is one file.
    query = start_archiving(spark, f"{base_dir.rstrip('/')}/measurements*.parquet",
                            f"{archive}/observations", f"{archive}/progress")
    query.awaitTermination()
    return read_archive(spark, f"{archive}/observations", year)


OBSERVATION_ARCHIVE_SQL = f"""
WITH versions AS (
  SELECT row_seq, extract_name, eventdatum, eventtijd, bemonsteringshoogte_code,
         waardebewerkings_methode_code, {', '.join(f'{st(c)} AS {c}' for c in CODES)},
         event_resultaattijd, event_waarde, event_aquocode
  FROM (SELECT DISTINCT * FROM measurements)),
ranked AS (
  SELECT *, row_number() OVER (observation ORDER BY event_resultaattijd DESC NULLS LAST, row_seq) AS place,
         count(*) OVER observation AS n_versions,
         dense_rank() OVER (observation ORDER BY event_waarde, event_aquocode) AS content
  FROM versions
  WINDOW observation AS (PARTITION BY eventdatum, eventtijd, bemonsteringshoogte_code,
                         waardebewerkings_methode_code, {', '.join(CODES)})),
contents AS (
  SELECT *, max(content) OVER (PARTITION BY eventdatum, eventtijd, bemonsteringshoogte_code,
                               waardebewerkings_methode_code, {', '.join(CODES)}) AS n_contents
  FROM ranked)
SELECT row_seq, extract_name, eventdatum, event_waarde, event_aquocode, n_versions,
       n_contents > 1 AS revised
FROM contents WHERE place = 1
"""
