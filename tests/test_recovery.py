"""A mapping recovered from a small delivery made up for the test."""

from pyspark.sql import functions as F

from tests.builders import frame, measurement
from tidemark.operators import recovery
from tidemark.session import joined_in_place, materialize


def test_mapping_recovered_from_results(spark):
    facts = frame(spark, "measurements", [
        # P1 feeds target 100 in thousandths, one value twice and one with a padded code.
        measurement(1, value=1500.0), measurement(2, value=1500.0, quality=50),
        measurement(3, p="P1 ", value=2500.0, day=(2024, 1, 2)), measurement(4, value=0.0),
        # P2 agrees with one of four results only; P3 was measured elsewhere.
        measurement(5, p="P2", value=1.5), measurement(6, "LOC2", p="P3", value=2.5, day=(2024, 1, 2)),
        measurement(7, p="P1", value=7.0, day=(2024, 1, 3)), measurement(8, "LOC9", value=7.0)])
    stations = frame(spark, "station_map", [
        {"map_row": i, "locatie_code": f"LOC{i}", "station_id": f"S{i} "} for i in (1, 2)])
    delivery = spark.createDataFrame([
        ("S1", "01/01/2024", "EB", "100", "=", "1.5000", "mg/L"),
        ("S1", "02/01/2024", "EB", "100", "=", "2.5000", "mg/L"),
        ("S1", "02/01/2024", "EB", "100", "=", "2.5000", "mg/L"),
        ("S1", "03/01/2024", "EB", "100", "=", "8.0000", "mg/L"),
        ("S1", "01/01/2024", "EB", "100", "=", "0.0000", "mg/L"),
        ("S1", "01/01/2024", "EB", "100", "", "NV", "mg/L"),
        ("", "01/01/2024", "EB", "100", "=", "1.5000", "mg/L"),
        ("S1", "01/01/2024", "", "200", "=", "9.0000", "")],
        "station string, sample_date string, fraction string, parameter_id string, lq string, "
        "result string, unit_id string")
    results = recovery.delivered_results(delivery)
    found = recovery.explaining_sources(results, facts, stations)
    assert [tuple(r) for r in found.collect()] == [
        ("EB", "100", "mg/L", "P1", "CONCTTE", "NVT", "ug/l", 0.001, 4, 3)]
    left = recovery.unexplained_targets(results, found)
    assert [tuple(r) for r in left.collect()] == [("", "200", "", 1)]
    # Repeats of the measurements change nothing.
    twice = recovery.explaining_sources(results, facts.union(facts), stations)
    assert twice.exceptAll(found).count() == 0 and twice.where(F.col("n_explained") == 3).count() == 1


def test_values_are_dealt_out_before_they_are_multiplied(spark, capsys):
    facts = frame(spark, "measurements", [measurement(1, value=1500.0)])
    stations = frame(spark, "station_map", [{"map_row": 1, "locatie_code": "LOC1", "station_id": "S1"}])
    results = materialize(spark.createDataFrame(
        [("S1", "01/01/2024", "1.5000", "EB", "100", "mg/L", 1)],
        "station string, sample_date string, result string, fraction string, parameter_id string, "
        "unit_id string, n long"))
    with joined_in_place(spark):
        found = recovery.explaining_sources(results, facts, stations)
        found.explain()
        assert found.count() == 1
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("result#" in line for line in dealt)
