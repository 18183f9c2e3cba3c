"""Column functions against Python's own semantics, on made-up values."""

import datetime
import random

from tidemark.functions import dates, ids, numbers, text


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_strip_matches_python_strip(spark):
    values = ["  a ", "\tb\n", " c　", "d ", "\x1ce\x1f", "", "   ", None, "f g"]
    got = [r.s for r in _one_col(spark, values, "string")
           .select(text.strip("x").alias("s")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_output_text_blanks_missing_spellings(spark):
    values = [None, "NaN", " none ", "<NA>", " x ", "nanx"]
    got = [r.s for r in _one_col(spark, values, "string")
           .select(text.output_text("x").alias("s")).collect()]
    assert got == ["", "", "", "", "x", "nanx"]


def test_format4_matches_python_rounding(spark):
    random.seed(7)
    values = [random.uniform(-5000, 5000) for _ in range(3000)]
    values += [k / 64 for k in range(-2000, 2000)]  # exact binary ties
    values += [5e-5, -5e-5, 0.0, -0.0, -0.00004, 2.5e-5, 1e15, -999.0, 0.00015]
    rows = _one_col(spark, values, "double").select("x", numbers.format4("x").alias("s"))
    bad = [(r.x, r.s) for r in rows.collect() if r.s != f"{r.x:.4f}"]
    assert bad == []


def test_number_parsing(spark):
    values = ["+2.457E-01", " 1,5 ", "abc", "1d", "nan", "-.5", "<0.7", "", None, "3."]
    got = [r.v for r in _one_col(spark, values, "string")
           .select(numbers.parse_result_text("x").alias("v")).collect()]
    assert got == [0.2457, 1.5, None, None, None, -0.5, None, None, None, 3.0]
    censored = [r.v for r in _one_col(spark, ["<0,7", ">12", "<<1", "1<"], "string")
                .select(numbers.parse_censored_text("x").alias("v")).collect()]
    assert censored == [0.7, 12.0, None, None]


def test_lab_dates_take_first_fitting_format(spark):
    values = ["13-06-2022", "2024-08-12", "02/04/2023 00:00", "5/22/2023", "10/10/2024",
              "31-02-2022", "8-06-2022", " 2023-06-21 ", None, "garbage"]
    df = _one_col(spark, values, "string").select(
        dates.parse_date("x").alias("d"), dates.parse_date_format_index("x").alias("i"))
    got = [(r.d, r.i) for r in df.collect()]
    D = datetime.date
    assert got == [(D(2022, 6, 13), 1), (D(2024, 8, 12), 2), (D(2023, 4, 2), 3),
                   (D(2023, 5, 22), 4), (D(2024, 10, 10), 4), (None, None), (None, None),
                   (D(2023, 6, 21), 2), (None, None), (None, None)]


def test_packed_timestamp(spark):
    rows = [("20240105", "905"), ("20240105", "09'05"), ("20240105", "0905"),
            ("20240105", "12345"), ("20241305", "0905"), ("20240105", None), ("20240105", "2460")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r.ts for r in df.select(dates.packed_timestamp("d", "t").alias("ts")).collect()]
    ts = datetime.datetime(2024, 1, 5, 9, 5)
    assert got == [ts, ts, ts, None, None, None, None]


def test_natural_id_order(spark):
    values = ["FISH", "1283", "6561a", None, "99", "6561", "1774", "IBD", "007"]
    df = _one_col(spark, values, "string").orderBy(*ids.natural_order("x"))
    assert [r.x for r in df.collect()] == ["007", "99", "1283", "1774", "6561", "6561a",
                                           "FISH", "IBD", None]


def test_classify_fraction(spark):
    values = ["nf", "Nnf", "pg", "pgnf", "NVT", None]
    got = [r.c for r in _one_col(spark, values, "string")
           .select(text.classify_fraction("x").alias("c")).collect()]
    assert got == ["dissolved", "dissolved", "particulate", "dissolved", "total", "total"]


def test_repair_unit(spark):
    got = _one_col(spark, ["Âµg/l", "mg/l"], "string").select(
        text.repair_unit("x").alias("u")).collect()
    assert [r.u for r in got] == ["µg/l", "mg/l"]
