"""Loading delimited text exports and mapping sheets into typed tables.

Columns are taken by the names in each file's header line, so files may order them
differently.  A record that doesn't fit the types or has too few or too many fields is set
aside with its text, and the job goes on with the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from tidemark.session import materialize
from tidemark.sources import schemas
from tidemark.sources.tables import Tables

TEXT_TYPES = (".csv", ".txt")
PACKED = ".gz"
# Headers are read by small jobs that mostly wait, so several run at once.
HEADER_JOBS = 16
RECORD = "_record"


@dataclass(frozen=True)
class Loaded:
    """``rows`` with the wanted columns; ``unreadable`` with ``file, record`` for the others."""

    rows: DataFrame
    unreadable: DataFrame


def _without_zone(schema: StructType) -> StructType:
    """``schema`` with times as written, which belong to no zone."""
    return StructType([StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType)
                                   else f.dataType) for f in schema.fields])


def _layouts(spark: SparkSession, path: str, options: dict) -> dict[tuple, list[str]]:
    """The files under ``path`` by their header names; only their first lines are read."""
    files = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(path).select("path").collect()]
    unknown = sorted({PurePosixPath(f.removesuffix(PACKED)).suffix for f in files} - set(TEXT_TYPES))
    if unknown:
        raise ValueError(f"{path}: can't read files of type {unknown}, only {list(TEXT_TYPES)}")

    def header(file: str) -> tuple[str, ...]:
        return tuple(n.removeprefix("\ufeff").strip() for n in spark.read.options(**options).csv(file).columns)

    layouts: dict[tuple, list[str]] = {}
    with ThreadPoolExecutor(HEADER_JOBS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            layouts.setdefault(names, []).append(file)
    return layouts


def load_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                   multiline: bool = True) -> Loaded:
    """Load the text files under ``path`` with the columns and types of ``schema``.

    Fields may be quoted with ``"``, doubled inside, and hold line breaks; without these,
    ``multiline=False`` lets Spark split large files.  Text keeps its case and outer blanks,
    empty fields are null, dates and times are in ISO form.  Further columns are ignored.  A
    file without one of the columns is refused, and so are unknown file types.  Files may be
    compressed with gzip, as ``.csv.gz`` or ``.txt.gz``; Spark can't split these.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "header": "true", "multiLine": str(multiline),
               "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
               "enableDateTimeParsingFallback": "false", "columnNameOfCorruptRecord": RECORD}
    types = {f.name: f.dataType for f in _without_zone(schema).fields}
    parts = []
    for names, files in _layouts(spark, path, options).items():
        missing = sorted(set(types) - set(names))
        if missing:
            raise ValueError(f"{files[0]}: no columns {missing}")
        fields = [StructField(n, types.get(n, StringType())) for n in names]
        read = (spark.read.options(**options).schema(StructType([*fields, StructField(RECORD, StringType())]))
                .csv(files))
        parts.append(read.select(*types, RECORD, F.col("_metadata.file_path").alias("_file")))
    if not parts:
        raise ValueError(f"{path}: no files")
    # Stored, because a record counts as readable only if all its fields have been parsed.
    parsed = materialize(reduce(DataFrame.union, parts))
    text = [n for n, t in types.items() if isinstance(t, StringType)]
    rows = parsed.where(F.col(RECORD).isNull()).select(
        *(F.nullif(n, F.lit("")).alias(n) if n in text else n for n in types))
    return Loaded(rows, parsed.where(F.col(RECORD).isNotNull()).select(
        F.col("_file").alias("file"), F.col(RECORD).alias("record")))


class DelimitedTables(Tables):
    """The input tables read from text: one file, or folder of files, per table.

    The exports are ``;``-separated, the mapping sheets ``,``-separated.  The yearly job
    takes this object like ``Tables``.
    """

    EXPORTS = ("measurements", "lab_results", "legacy_measurements")

    @cached_property
    def loaded(self) -> dict[str, Loaded]:
        """What has been read so far, by table, with the records set aside."""
        return {}

    def _read(self, name: str) -> DataFrame:
        if name not in self.loaded:
            self.loaded[name] = load_delimited(self.spark, f"{self.base_dir}/{name}", schemas.TABLES[name],
                                               ";" if name in self.EXPORTS else ",")
        return self.loaded[name].rows
