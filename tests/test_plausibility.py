"""Checks of results against each other on small made-up rows."""

import datetime
import math

import pytest

from tests.builders import frame, measurement
from tidemark.operators import plausibility
from tidemark.plans import published

RESOLVED = ("row_seq long, station string, sample_date date, fraction string, parameter_id string, "
            "unit_id string, quality int, raw_value double, result double, lq string, "
            "parameter_code string, grootheid_code string")


def resolved(spark, rows):
    """Harmonized rows of one series, changed by each dict of ``rows``."""
    usual = {"station": "S1", "sample_date": datetime.date(2024, 5, 1), "fraction": "EB",
             "parameter_id": "100", "unit_id": "ug/L", "quality": 0, "raw_value": 1.0, "result": 1.0,
             "lq": "=", "parameter_code": "Cd", "grootheid_code": "CONCTTE"}
    names = [c.split()[0] for c in RESOLVED.split(", ")]
    return spark.createDataFrame([tuple(({"row_seq": i} | usual | r)[n] for n in names)
                                  for i, r in enumerate(rows)], RESOLVED)


def test_dissolved_part_above_the_total(spark):
    part = {"fraction": "DIS", "parameter_id": "101"}
    rows = resolved(spark, [
        {"result": 2.0}, part | {"result": 3.0, "parameter_code": "Cd "},
        part | {"result": 5.0, "lq": "<"}, part | {"result": 2.0}, {"result": 1.0, "lq": ">"},
        part | {"result": 9.0, "unit_id": "mg/L"}, part | {"result": 9.0, "parameter_code": "cd"},
        part | {"result": 9.0, "quality": 99}, {"result": 2.5, "parameter_id": "102"},
        part | {"result": 9.0, "unit_id": None}, {"result": 1.0, "unit_id": None}])
    got = plausibility.dissolved_above_total(rows).collect()
    assert sorted((r.dissolved_row, r.total_row, r.dissolved, r.total) for r in got) == [
        (1, 0, 3.0, 2.0), (1, 8, 3.0, 2.5)]


@pytest.mark.parametrize("factor", [1.0, 250.0])
def test_results_far_from_their_series(spark, factor):
    usual = [1.0, 1.1, 0.9, 1.2, 0.8, 1.0, 1.1, 0.9, 1.3]
    rows = [{"result": v * factor} for v in [*usual, 1000.0]]
    rows += [{"station": "short", "result": v} for v in [*usual[:8], 1000.0]]
    rows += [{"station": "constant", "result": v} for v in [1.0] * 12 + [1000.0]]
    got = plausibility.suspect_results(resolved(spark, rows)).collect()
    assert [(r.row_seq, r.station) for r in got] == [(9, "S1")]
    assert math.isclose(got[0].usual_result, factor) and math.isclose(got[0].ratio, 1000)


def test_trend_without_the_seasons(spark):
    def sample(year, month, value, **more):
        return {"sample_date": datetime.date(year, month, 3), "result": value} | more
    # Summers are ten times higher; only the changes between years count.
    rows = [sample(2020 + y, m, level + y) for y in range(4) for m, level in ((1, 1.0), (7, 10.0))]
    rows += [sample(2020, 1, 50.0), sample(2020, 1, 0.5)]  # the month's median stays 1.0
    rows += [sample(y, 1, 2.0, station="flat") for y in (2020, 2021, 2023)]
    rows += [sample(2020, 1, 1.0, station="one year"), sample(2020, 2, 1.0, station="one year")]
    got = {r.station: r for r in plausibility.seasonal_trends(resolved(spark, rows)).collect()}
    assert set(got) == {"S1", "flat"}
    up, flat = got["S1"], got["flat"]
    assert (up.n_months, up.n_pairs, up.s, up.slope) == (8, 12, 12, 1.0)
    assert math.isclose(up.z, 11 / math.sqrt(2 * 4 * 3 * 13 / 18))
    assert (flat.n_months, flat.n_pairs, flat.s, flat.z, flat.slope) == (3, 3, 0, 0.0, 0.0)


def test_nearest_station_of_unmapped_locations(spark):
    def at(row, code, lat, lon):
        return measurement(row, code) | {"locatie_lat_etrs89": lat, "locatie_lon_etrs89": lon}
    facts = frame(spark, "measurements", [
        at(1, "A", 52.0, 5.0), at(2, "B", 52.0, 5.2), at(3, "a", 52.0, 5.01), at(4, "a", 52.0, None),
        at(5, "middle", 52.0, 5.1), at(6, "nowhere", None, None), at(7, None, 52.0, 5.0)])
    stations = frame(spark, "station_map", [
        {"map_row": 2, "locatie_code": "A", "station_id": "second"},
        {"map_row": 1, "locatie_code": "A", "station_id": "first"},
        {"map_row": 3, "locatie_code": "B", "station_id": "SB"},
        {"map_row": 4, "locatie_code": "unmeasured", "station_id": "SU"}])
    got = {r.locatie_code: r for r in plausibility.nearest_stations(facts, stations).collect()}
    assert set(got) == {"a", "middle"}
    assert (got["a"].n_rows, got["a"].nearest_code, got["a"].station_id) == (2, "A", "first")
    assert abs(got["a"].distance_m - 6371000 * math.radians(0.01) * math.cos(math.radians(52))) < 1
    alone = plausibility.nearest_stations(facts, stations.where("map_row > 3")).collect()
    assert len(alone) == 4 and {r.nearest_code for r in alone} == {None}


def test_deliveries_compared_by_key(spark):
    schema = ("reporting_year int, station string, sample_date string, fraction string, "
              "parameter_id string, lq string, result string, unit_id string")
    def row(station, result, lq="=", parameter="100", unit="ug/L"):
        return (2024, station, "01/05/2024", "EB", parameter, lq, result, unit)
    ours = [row("same", "1.0000"), row("same", "2.0000"), row("text", "1.5000"), row("repeat", "1"),
            row("ours", "1"), row("blank", "1", unit="")]
    theirs = [row("same ", "2.0000"), row("same", "1.0000"), row("text", "1.5"), row("repeat", "1"),
              row("repeat", "1"), row("theirs", "1"), row("blank", "1", unit=None),
              row("S", "NM", parameter="200")]
    both = [spark.createDataFrame(r, schema) for r in (ours, theirs)]
    got = {r.parameter_id: tuple(r)[2:] for r in published.compare_deliveries(*both).collect()}
    assert got == {"100": (2, 2, 1, 1), "200": (0, 0, 1, 0)}
    assert [tuple(r)[2:] for r in published.compare_deliveries(both[0], both[0]).collect()] == [
        (5, 0, 0, 0)]
