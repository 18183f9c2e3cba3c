"""Readers for the input tables.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet``.  ``Tables`` reads each one lazily with its explicit
schema; nothing is scanned until a query runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_extracts(spark: SparkSession, paths, schema=schemas.MEASUREMENTS,
                  fmt: str = "parquet") -> DataFrame:
    """Scan every extract file with an explicit schema.

    Each row records the file it came from in ``source_file``, so rows that
    were filed in another year's extract can be traced.  A glob or a list
    of folders is one scan: Spark splits the files into tasks.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("sep", ";").option("escape", '"')
    df = reader.format(fmt).load(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_year(spark: SparkSession, base: str, year: int, late_years: int = 1,
              schema=schemas.MEASUREMENTS) -> DataFrame:
    """One year's observations from extract folders ``<base>/year=<year>``.

    Rows that came late lie in the folders of the next ``late_years``, so these are read too.
    All other folders are skipped.
    """
    rows = spark.read.schema(schema).parquet(base)
    return rows.where(F.col("year").between(year, year + late_years)
                      & F.col("eventdatum").between(f"{year:04d}-01-01", f"{year:04d}-12-31")).drop("year")


class Tables:
    """Lazy accessors for the tables of one table folder.

    The fact tables (measurements, lab results, legacy measurements) grow
    with the data; the others are small mapping and code tables.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def _read(self, name):
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def measurements(self) -> DataFrame:
        return self._read("measurements")

    @cached_property
    def lab_results(self) -> DataFrame:
        return self._read("lab_results")

    @cached_property
    def legacy_measurements(self) -> DataFrame:
        return self._read("legacy_measurements")

    @cached_property
    def parameter_map(self) -> DataFrame:
        return self._read("parameter_map")

    @cached_property
    def station_map(self) -> DataFrame:
        return self._read("station_map")

    @cached_property
    def fraction_map(self) -> DataFrame:
        return self._read("fraction_map")

    @cached_property
    def lab_stations(self) -> DataFrame:
        return self._read("lab_stations")

    @cached_property
    def assessments(self) -> DataFrame:
        return self._read("assessments")

    @cached_property
    def legacy_crosswalk(self) -> DataFrame:
        return self._read("legacy_crosswalk")

    @cached_property
    def registry(self) -> DataFrame:
        return self._read("registry")

    @cached_property
    def target_catalogue(self) -> DataFrame:
        return self._read("target_catalogue")

    @cached_property
    def code_lists(self) -> DataFrame:
        return self._read("code_lists")
