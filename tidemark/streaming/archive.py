"""An archive of observations by sample year that grows while extract files arrive.

Extracts bring late, repeated and corrected rows.  New files are appended to the folders of
the years in which their rows were sampled, by a stream whose log lets readers see each batch
whole or not at all.  Nothing is rewritten: which version of an observation is current is
worked out when the archive is read, from one year's folder at a time if need be.  So neither
the order of arrival nor a file that comes twice makes a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from tidemark.functions.text import strip
from tidemark.sources import schemas

YEAR = "sample_year"
CODES = ("locatie_code", "parameter_code", "grootheid_code", "hoedanigheid_code", "eenheid_code")
# Rows that agree in these are versions of one observation.
OBSERVATION = ("eventdatum", "eventtijd", "bemonsteringshoogte_code",
               "waardebewerkings_methode_code", *CODES)
VERSION = ("row_seq", "extract_name", "event_resultaattijd", "event_waarde", "event_aquocode")


def _archived(measurements: DataFrame) -> DataFrame:
    return measurements.withColumns({c: strip(c) for c in CODES}).select(
        *OBSERVATION, *VERSION, F.year("eventdatum").alias(YEAR))


def start_archiving(spark: SparkSession, extracts: str, archive: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append the rows of new extract files under ``extracts``; returns the running query.

    With ``available_now`` it stops after the files that are there, else it waits for more.
    ``checkpoint`` records what was archived, so a restart neither skips nor repeats a file.
    """
    rows = spark.readStream.schema(schemas.MEASUREMENTS).parquet(extracts)
    writer = (_archived(rows).writeStream.format("parquet").partitionBy(YEAR)
              .option("path", archive).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_archive(spark: SparkSession, archive: str, year: int | None = None) -> DataFrame:
    """The current version of every archived observation, or of those sampled in ``year``.

    Current is the version with the latest result time, where none is the earliest, and then
    the lowest ``row_seq``.  ``n_versions`` counts the versions and ``revised`` tells whether
    they differ in value or quality code.  Rows are known by extract and ``row_seq``, so one
    that was archived twice counts once.  Rows without a date are found with all years only.
    """
    kinds = {f.name: f for f in schemas.MEASUREMENTS.fields}
    schema = StructType([kinds[c] for c in (*OBSERVATION, *VERSION)]).add(YEAR, IntegerType())
    rows = spark.read.schema(schema).parquet(archive)
    if year is not None:
        rows = rows.where(F.col(YEAR) == year)
    content = F.struct("event_waarde", "event_aquocode")
    current = F.max_by(F.struct(*VERSION), F.struct("event_resultaattijd", -F.col("row_seq")))
    return (rows.groupBy(*OBSERVATION)
            .agg(current.alias("current"), F.count_distinct("extract_name", "row_seq").alias("n_versions"),
                 (F.min(content) != F.max(content)).alias("revised"))
            .select("current.row_seq", "current.extract_name", "eventdatum", "current.event_waarde",
                    "current.event_aquocode", "n_versions", "revised"))
