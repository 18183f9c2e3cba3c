"""Sheets exported as text with a preamble above the header.

A sheet export may start with title lines before the real header row.
``read_sheet`` keeps every line, in file order, and ``promote_header``
drops the preamble and splits the other lines into the header's columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMNS = ("_file", "_block", "_pos")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the sheet files under ``path`` as ``line``, in file order.

    The order key is (file path, block offset, position in the split):
    text sources have no row index, so the position is taken at the scan,
    before any shuffle can reorder rows.  Blank lines count as lines.  A
    quoted cell must not hold a line break.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))


def promote_header(sheet: DataFrame, header_row: int = 0, sep: str = ";") -> DataFrame:
    """Drop the lines before ``header_row`` (0-based) and use that line as header.

    The header alone decides how many columns there are, whatever the title
    lines look like; a shorter line has nulls at its end.  Blank lines below
    the header are left out.  Only the first ``header_row + 1`` lines are
    brought to the driver (a top-k over the order key); the body stays
    distributed.
    """
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    first = sheet.select(order.alias("_o"), "line").orderBy("_o").limit(header_row + 1).collect()
    if len(first) <= header_row:
        raise ValueError(f"sheet has fewer than {header_row + 1} lines")
    head = first[header_row]
    cells = next(csv.reader([head["line"].lstrip("\ufeff")], delimiter=sep), [])
    names = [cell.strip() or f"column_{i}" for i, cell in enumerate(cells)]
    types = {"_file": "string", "_block": "bigint", "_pos": "bigint"}
    header_key = F.struct(*[F.lit(head["_o"][c]).cast(types[c]).alias(c)
                            for c in ORDER_COLUMNS])
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    cells = F.from_csv("line", schema.simpleString()[len("struct<"):-1].replace(":", " "),
                       {"sep": sep, "quote": '"', "escape": '"'})
    body = sheet.where((order > header_key) & (F.trim("line") != "")).select(cells.alias("row"))
    return body.select("row.*").toDF(*names)
