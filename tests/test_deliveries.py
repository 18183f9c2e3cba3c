"""Deliveries of one and several years on small made-up tables."""

import datetime
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, mapping, measurement
from tidemark import session
from tidemark.operators import audit, coverage, delivery, harmonize, legacy
from tidemark.plans import audits, yearly
from tidemark.sources import sinks, tables

FACTS = [measurement(1, value=1.0, day=(2022, 5, 1)), measurement(2, value=2.0, day=(2024, 5, 1)),
         measurement(3, "LOC2", p="P2", value=3.0, day=(2024, 12, 31)),
         measurement(4, "LOC2", value=4.0, day=(2023, 1, 1)),
         measurement(5, "LOC2", p="P2", value=5.0, day=(2023, 1, 1))]
PARAMETERS = [mapping(0), mapping(1, p="P2", pid="200"), mapping(2, p="-", pid="300", reported="N"),
              mapping(3, p="--", pid="FISH", unit="cl", reported="AM")]
LAB = {"lab_row": 1, "umeetpunt": "L3", "ugeplandedatum": "2024-03-04", "resulttext": "1.5",
       "resultvalue": 1.5, "uhoedanigheid": "NVT"}


def made(spark, facts=FACTS):
    """Input tables: two measured stations, one with lab results only, one manual, one silent."""
    return SimpleNamespace(
        spark=spark, measurements=frame(spark, "measurements", facts),
        parameter_map=frame(spark, "parameter_map", PARAMETERS),
        station_map=frame(spark, "station_map", [
            {"map_row": i, "locatie_code": f"LOC{i}", "station_id": f"S{i} "} for i in range(1, 6)]),
        fraction_map=frame(spark, "fraction_map", [{"hoedanigheid_code": "NVT", "fraction": "EB"}]),
        lab_results=frame(spark, "lab_results", [LAB]),
        lab_stations=frame(spark, "lab_stations", [{"lab_code": "L3", "station_id": "S3"}]),
        assessments=frame(spark, "assessments", [
            {"assessment_row": 1, "station_id": "S4", "parameter_id": "FISH", "class_label": "Good"}]))


def counted(rows, *columns):
    return Counter(tuple(r) for r in rows.select(*columns or rows.columns).collect())


def test_a_delivery_holds_its_year_and_every_station_that_reports(spark):
    rows = yearly.delivery_blocks(made(spark), 2024).collect()
    assert sorted((r.station, r.sample_date) for r in rows if r.block <= 3) == [
        ("S1", "01/05/2024"), ("S2", "31/12/2024"), ("S3", "04/03/2024"), ("S4", "31/12/2024")]
    # Lab and manual stations get NM rows like measured ones.
    assert sorted(r.station for r in rows if r.block == 4) == ["S1", "S2", "S3", "S4"]
    combinations = {(r.fraction, r.parameter_id, r.unit_id) for r in rows if r.block <= 3}
    have = {(r.station, r.fraction, r.parameter_id, r.unit_id) for r in rows}
    assert len(combinations) == 4 and len([r for r in rows if r.block == 5]) == 12
    assert all((s, *c) in have for s in ("S1", "S2", "S3", "S4") for c in combinations)


def test_silent_stations_complete_the_delivery(spark):
    t = made(spark)
    full = yearly.delivery_blocks(t, 2024)
    reported = full.where("block <= 3").drop("block")
    silent = coverage.silent_station_rows(reported, t.station_map, t.parameter_map)
    assert {r.station for r in silent.collect()} == {"S5"} and silent.count() == 5
    combinations = {(r.fraction, r.parameter_id, r.unit_id) for r in reported.collect()}
    have = {(r.station, r.fraction, r.parameter_id, r.unit_id)
            for r in full.drop("block").unionByName(silent).collect()}
    assert all((f"S{i}", *c) in have for i in range(1, 6) for c in combinations)


def test_backfill_equals_single_years_which_do_not_touch_each_other(spark):
    t = made(spark)
    all_years = yearly.blocks_by_year(t, [2022, 2023, 2024])
    columns = [*delivery.DELIVERY_COLUMNS, "block"]
    of = lambda rows, year: counted(rows.where(F.col("reporting_year") == year), *columns)
    assert of(all_years, 2024) == counted(yearly.delivery_blocks(t, 2024), *columns)
    measured = yearly.measured_delivery(t)
    assert counted(all_years.where("block = 1"), *delivery.DELIVERY_COLUMNS) == counted(
        delivery.standardize(measured))
    assert all_years.where("block = 3 AND reporting_year < 2024").count() == 0
    # In 2023 one station has both combinations, so there is nothing to fill in.
    assert all_years.where("block = 5 AND reporting_year = 2023").count() == 0
    changed = yearly.blocks_by_year(made(spark, FACTS[:3]), [2022, 2023, 2024])
    assert of(changed, 2022) == of(all_years, 2022) and of(changed, 2024) == of(all_years, 2024)
    # A year without any mapped row still lists what is never measured.
    assert [(r.station, r.parameter_id) for r in
            changed.where("reporting_year = 2023").collect()] == [("DEFAULT", "300")]


def test_parts_join_into_one_file_for_each_year(spark, tmp_path):
    rows = [(2023 + i % 2, f"S{i:03d}", "01/01/2024", "EB", 'a";\nb' if i == 7 else str(i), "=", "", "u", 1)
            for i in range(200)]
    names = ["reporting_year", *delivery.DELIVERY_COLUMNS, "block"]
    df = spark.createDataFrame(rows, names).repartition(5)
    run = sinks.write_deliveries(df, str(tmp_path))
    assert sinks.write_deliveries(df, str(tmp_path)) > run
    for year in (2023, 2024):
        parts = sorted((tmp_path / f"year={year}" / f"run={run}").glob("part-*"))
        text = "".join(p.read_text(encoding="utf-8") for p in parts)
        assert text.startswith("﻿Unieke identiticatie meetpunt;") and text.count("Resultaat") == 1
        joined = tmp_path / f"{year}.csv"
        joined.write_text(text, encoding="utf-8")
        back = sinks.read_delivery(spark, str(joined))
        stations = [r.station for r in back.collect()]
        assert stations == sorted(stations) and len(stations) == 100
        assert counted(back) == counted(df.where(F.col("reporting_year") == year),
                                        *delivery.DELIVERY_COLUMNS)
    with pytest.raises(KeyError, match="unit_id"):
        sinks.write_delivery(df.drop("unit_id"), str(tmp_path / "none"))


def test_missing_values_that_leak_into_results(spark):
    ids = {"a": "1283", "b": "1629", "c": "1630", "d": "55", "e": "66", "f": "77"}
    t = made(spark, [measurement(i, p=p, value=v, quality=q) for i, (p, v, q) in enumerate([
        ("a", -999.0, 0), ("b", 5.0, 0), ("c", -999.0, 0), ("d", -999.0, 99), ("e", -999.0, 0),
        ("f", -999.0, 0)])])
    t.parameter_map = frame(spark, "parameter_map", [
        mapping(i, p=p, pid=pid, conversion=1.0 if p == "f" else 0.001, reported="SNV" if p == "e" else None)
        for i, (p, pid) in enumerate(ids.items())])
    rows = yearly.after_compounds(t)
    found = delivery.leaked_sentinels(rows, yearly.mapping.forced_not_valid_ids(t.parameter_map)).collect()
    # 55 is a gap, 66 always NV, 77 keeps the code as it is.  1774 is the sum of the first three.
    assert sorted((r.parameter_id, r.derived, round(r.result, 3), r.n_sentinels) for r in found) == [
        ("1283", False, -0.999, 1), ("1630", False, -0.999, 1), ("1774", True, -1.993, 2)]


def test_comparing_an_old_and_a_current_export(spark):
    day = datetime.date(2024, 1, 1)
    days = [day + datetime.timedelta(i) for i in range(3)]
    kind = "station string, parameter_id string, day date, mean double"
    old = spark.createDataFrame([("S", "1", days[0], 2.0), ("S", "1", days[1], 4.0), ("S", "2", day, 0.0),
                                 ("S", "3", day, None), (None, "1", day, 1.0), ("S", "4", day, 1.0)], kind)
    new = spark.createDataFrame([("S", "1", days[1], 8.0), ("S", "1", days[2], 9.0), ("S", "2", day, 5.0),
                                 ("S", "4", day, None)], kind)
    got = {r.parameter_id: tuple(r)[2:] for r in legacy.compare_exports(old, new).collect()}
    assert got == {"1": (2, 2, 1, 4.0, 8.0, 2.0), "2": (1, 1, 1, 0.0, 5.0, None),
                   "4": (1, 0, 0, None, None, None)}


def test_rows_are_counted_while_the_job_writes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t, counts = yearly.Tables(spark, folder), audit.RowCounts()
    harmonize.harmonize(t.measurements, t.parameter_map, t.station_map, t.fraction_map,
                        watch=counts).write.format("noop").mode("overwrite").save()
    assert counted(counts.changes(spark)) == counted(audits.stage_row_counts(spark, folder))


def test_extract_folders_of_other_years_are_skipped(spark, tmp_path):
    base = str(tmp_path / "extracts")
    facts = frame(spark, "measurements", [measurement(1, day=(2023, 6, 1)), measurement(2, day=(2023, 12, 30)),
                                          measurement(3, day=(2024, 1, 1)), measurement(4, day=(2021, 1, 1))])
    filed = F.when(F.col("row_seq") == 2, 2024).otherwise(F.year("eventdatum"))
    facts.withColumn("year", filed).write.partitionBy("year").parquet(base)
    rows = tables.read_year(spark, base, 2023)
    assert sorted(r.row_seq for r in rows.collect()) == [1, 2]  # row 2 came late
    assert {f.split("year=")[1][:4] for f in rows.inputFiles()} >= {"2023", "2024"}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan.split("PushedFilters")[0]


def test_intermediate_tables_go_with_their_job(spark, tmp_path):
    folder = Path(session.shared_dir(spark).removeprefix("file:")) / "tidemark" / "intermediate"
    kept = session.materialize(spark.range(3))
    before = set(folder.iterdir())
    with session.temporary_tables(spark):
        result = session.materialize(session.materialize(spark.range(5)))
        assert len(set(folder.iterdir())) == len(before) + 2
        result.write.parquet(f"{tmp_path}/result")
    with pytest.raises(ZeroDivisionError), session.temporary_tables(spark):
        session.materialize(spark.range(5))
        1 / 0
    assert set(folder.iterdir()) == before
    assert kept.count() == 3 and spark.read.parquet(f"{tmp_path}/result").count() == 5
