"""Operators on small made-up tables, with odd rows: null keys, repeats, ties."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, mapping, measurement
from tidemark.operators import compounds, coverage, delivery, harmonize, mapping as mp, quality

D = datetime.date


@pytest.fixture(scope="module")
def dims(spark):
    stations = frame(spark, "station_map", [
        {"map_row": 0, "locatie_code": "LOC1", "station_id": "NL001"},
        {"map_row": 1, "locatie_code": "LOC2", "station_id": "NL002"},
        {"map_row": 2, "locatie_code": "LOC2", "station_id": "NL002b"},
        {"map_row": 3, "locatie_code": None, "station_id": "NLNULL"}])
    fractions = frame(spark, "fraction_map", [
        {"hoedanigheid_code": "NVT", "fraction": "EB"},
        {"hoedanigheid_code": "nf", "fraction": "DIS"}])
    return stations, fractions


def test_lookup_first_row_wins_even_with_null_target(spark):
    facts = frame(spark, "measurements", [measurement(1, p="P1 "), measurement(2, p="P2"),
                                          measurement(3, p="P3"), measurement(4, p=None)])
    pm = frame(spark, "parameter_map", [
        mapping(0, p="P1", pid="100", conversion=2.0), mapping(1, p="P1", pid="999"),
        mapping(2, p="P2", pid=None), mapping(3, p="P2", pid="200"),
        mapping(4, p="P3", pid="300", reported="N"),
        mapping(5, p=None, pid="400")])
    out = mp.lookup_parameters(facts, pm).select("row_seq", "parameter_id", "conversion")
    assert sorted(out.collect()) == [(1, "100", 2.0), (4, "400", 1.0)]


def test_station_lookup_multiplies_and_matches_null(spark, dims):
    stations, _ = dims
    facts = frame(spark, "measurements", [measurement(1, code="LOC2"), measurement(2, code=None),
                                          measurement(3, code="LOC9"), measurement(4, code="LOC1 ")])
    got = sorted(mp.attach_stations(facts, stations).select("row_seq", "station").collect(),
                 key=lambda r: (r[0], r[1] or ""))
    assert got == [(1, "NL002"), (1, "NL002b"), (2, "NLNULL"), (3, None), (4, None)]


def test_fraction_lookup_strips_and_never_matches_null(spark, dims):
    _, fractions = dims
    facts = frame(spark, "measurements", [measurement(1, h="nf "), measurement(2, h=None)])
    got = sorted(mp.attach_fractions(facts, fractions).select("row_seq", "fraction").collect())
    assert got == [(1, "DIS"), (2, None)]


def _typed(spark, rows):
    return spark.createDataFrame(rows, "row_seq bigint, station string, sample_date date, "
                                       "fraction string, parameter_id string, "
                                       "source_unit string, quality int")


def test_case_labels_partition_rows(spark):
    rows = [(1, "S", D(2024, 1, 1), "EB", "100", "ug/l", 3),
            (2, "S", D(2024, 1, 1), "EB", "100", "ug/l", 0),
            (3, "S", D(2024, 1, 1), "EB", "100", "ug/l", 0),
            (4, "S", D(2024, 1, 1), "EB", "100", "ug/l", 50),
            (5, "S", D(2024, 1, 1), "EB", "100", "ug/l", None),
            (6, None, None, None, "100", None, 99),
            (7, None, None, None, "100", None, 90),
            (8, "S", D(2024, 1, 2), "EB", "100", "ug/l", 25)]
    out = {r.row_seq: (r.label, r.best_quality)
           for r in quality.case_labels(_typed(spark, rows)).collect()}
    assert out == {1: ("superseded", 0), 2: ("kept", 0), 3: ("tie", 0), 4: ("invalid", 0),
                   5: ("invalid", 0), 6: ("superseded", 90), 7: ("kept", 90),
                   8: ("invalid", None)}


def test_case_notes_count_worse_codes(spark):
    rows = [(1, "S", D(2024, 1, 1), "EB", "100", "ug/l", 3),
            (2, "S", D(2024, 1, 1), "EB", "100", "ug/l", 0),
            (3, "S", D(2024, 1, 1), "EB", "100", "ug/l", 0),
            (4, "S", D(2024, 1, 1), "EB", "100", "ug/l", 99),
            (5, "S", D(2024, 1, 1), "EB", "100", "ug/l", 99)]
    (r,) = quality.case_notes(_typed(spark, rows)).collect()
    assert (r.best_quality, r.kept_row_seq, r.n_rows, r.has_worse, r.n_ties) == (0, 2, 5, True, 1)
    assert r.worse_codes == {3: 1, 99: 2}


def test_resolution_does_not_depend_on_partitioning(spark):
    rows = [(i, f"S{i % 3}", D(2024, 1, 1 + i % 4), "EB", str(i % 5), "ug/l", [0, 3, 90, 99][i % 4])
            for i in range(200)]
    df = _typed(spark, rows)
    a = sorted(quality.resolve_cases(df).collect())
    b = sorted(quality.resolve_cases(df.repartition(7)).collect())
    assert a == b


HCOLS = ("row_seq bigint, station string, sample_date date, fraction string, "
         "parameter_id string, unit_id string, conversion double, quality int, "
         "raw_value double, result double, lq string, source_unit string")


def _h(spark, rows):
    return spark.createDataFrame(rows, HCOLS)


def test_compound_contract(spark):
    d1, d2 = D(2024, 1, 1), D(2024, 1, 2)
    rows = [
        # complete 6561 group on d1 with a duplicate source row and quality 99
        (1, "S", d1, "EB", "6561a", "ug", 1.0, 0, 1.0, 1.0, "=", "ug/l"),
        (2, "S", d1, "EB", "6561b", "ug", 1.0, 99, 2.0, 2.0, "<", "ug/l"),
        (3, "S", d1, "EB", "6561b", "ug", 1.0, 0, None, None, None, "ug/l"),
        # lone 6561a on d2: incomplete, stays
        (4, "S", d2, "EB", "6561a", "ug", 1.0, 0, 5.0, 5.0, "=", "ug/l"),
        # 6561b in the wrong fraction does not count
        (5, "S", d2, "DIS", "6561b", "ug", 1.0, 0, 5.0, 5.0, "=", "ug/l"),
        # null station groups together
        (6, None, None, "EB", "6561a", "ug", 1.0, 3, 1.5, 1.5, None, "ug/l"),
        (7, None, None, "EB", "6561b", "ug", 1.0, 0, 2.5, 2.5, None, "ng/l"),
        # an existing target row stays as it is
        (8, "S", d1, "EB", "6561", "ug", 1.0, 0, 9.0, 9.0, "=", "ug/l"),
    ]
    rules = compounds.rules_frame(spark)
    groups = compounds.compound_groups(_h(spark, rows), rules)
    got = {(r.station, r.sample_date): r for r in compounds.compound_rows(groups).collect()}
    assert set(got) == {("S", d1), (None, None)}
    g = got[("S", d1)]
    assert (g.result, g.quality, g.lq, g.n_sources, g.fraction) == (3.0, 99, "<", 3, "EB")
    n = got[(None, None)]
    assert (n.result, n.quality, n.lq, n.source_unit) == (4.0, 3, None, "")
    inc = compounds.incomplete_groups(groups).collect()
    assert [(r.station, r.available, r.missing) for r in inc] == [("S", ["6561a"], ["6561b"])]
    after = compounds.apply_compounds(_h(spark, rows), rules)
    kept = sorted(r.row_seq for r in after.where(~F.col("derived")).collect())
    assert kept == [4, 5, 8]
    assert after.where("derived").count() == 2


def test_rule_validation():
    with pytest.raises(ValueError):
        compounds.CompoundRule("X", ("a", "a"))
    with pytest.raises(ValueError):
        compounds.CompoundRule("X", ("a", "b"), signs=("+", "*"))
    with pytest.raises(ValueError):
        compounds.CompoundRule("X", ("a", "b"), signs=("+",))
    with pytest.raises(ValueError):
        compounds.CompoundRule("X", ("a", "b"), unit_source="c")
    assert compounds.CompoundRule("X", ("a", "b"), unit_source="0").unit_source is None


def test_rule_layers_read_other_targets(spark):
    d = D(2024, 1, 1)
    rows = [(1, "S", d, "EB", "a", "u", 1.0, 0, 1.0, 1.0, "=", "u"),
            (2, "S", d, "EB", "b", "u", 1.0, 0, 2.0, 2.0, "=", "u"),
            (3, "S", d, "EB", "c", "u", 1.0, 3, 4.0, 4.0, "<", "u")]
    rules = compounds.rules_frame(spark, (
        compounds.CompoundRule("T2", ("T1", "c"), fractions=("EB", "EB")),
        compounds.CompoundRule("T1", ("a", "b"), signs=("+", "-"), fractions=("EB", "EB"),
                               remove_sources=True)))
    out = compounds.apply_rule_layers(_h(spark, rows), rules)
    got = {r.parameter_id: (r.result, r.quality, r.lq) for r in out.collect()}
    assert got == {"c": (4.0, 3, "<"), "T1": (-1.0, 0, "="), "T2": (3.0, 3, "<")}
    with pytest.raises(ValueError):
        compounds.rule_layers([compounds.CompoundRule("A", ("B",)),
                               compounds.CompoundRule("B", ("A",))])


def test_render_measured_rules(spark):
    rows = [(1, "S ", D(2024, 3, 5), None, "100", "µg/L", 1.0, 99, None, None, None, "u"),
            (2, "S", None, "EB", "200", None, 1.0, 0, 1.0, 0.00005, "=", "u"),
            (3, "S", D(2024, 3, 5), "nan", "300", "x", 0.001, 0, -999.0, -0.999, "=", "u"),
            (4, "S", D(2024, 3, 5), "EB", "400", "x", 1.0, 0, -999.0, -999.0, "=", "u"),
            (5, "S", D(2024, 3, 5), "EB", "500", "x", 1.0, 0, 2.0, 2.0, "=", "u")]
    ids = spark.createDataFrame([("500",)], "parameter_id string")
    out = {r.parameter_id: r for r in delivery.render_measured(_h(spark, rows), ids).collect()}
    assert out["100"].result == "NV" and out["100"].sample_date == "05/03/2024"
    assert out["100"].fraction == "" and out["100"].station == "S"
    assert out["200"].result == "0.0001" and out["200"].sample_date == ""
    assert out["300"].result == "-0.9990" and out["300"].fraction == ""
    assert out["400"].result == "NV"
    assert out["500"].result == "NV"


def _delivery(spark, rows):
    return spark.createDataFrame(rows, "station string, sample_date string, fraction string, "
                                       "parameter_id string, lq string, result string, "
                                       "unit_id string")


def test_local_not_measured_rows_complete_every_station(spark):
    rows = [("A", "01/01/2024", "EB", "1", "=", "1.0000", "u"),
            ("A", "01/01/2024", "", "2", "=", "NV", ""),
            ("B", "01/01/2024", "EB", "1", "=", "2.0000", "u"),
            ("C ", "01/01/2024", "EB", "3", "=", "2.0000", "u"),
            ("", "01/01/2024", "EB", "4", "=", "2.0000", "u")]
    d = _delivery(spark, rows)
    nm = coverage.not_measured_local(d)
    full = d.unionByName(nm)
    stations = {r.station.strip() for r in d.collect() if r.station.strip()}
    expected = {(r.fraction, r.parameter_id, r.unit_id) for r in d.collect()}
    have = {(r.station.strip(), r.fraction, r.parameter_id, r.unit_id) for r in full.collect()}
    assert all((s, *e) in have for s in stations for e in expected)
    assert nm.count() == len(stations) * len(expected) - 4
    assert all(r.result == "NM" and r.lq == "=" for r in nm.collect())


def test_global_not_measured_rows_default_station(spark):
    pm = frame(spark, "parameter_map", [mapping(0, pid=" 9 ", unit=None, reported="N"),
                                        mapping(1, pid="9", unit=None, reported="N"),
                                        mapping(2, pid=None, reported="N"),
                                        mapping(3, pid="8", reported="n")])
    empty = _delivery(spark, [])
    got = [tuple(r) for r in coverage.not_measured_global(empty, pm).collect()]
    assert got == [("DEFAULT", "", "", "9", "=", "NM", "")]
    two = _delivery(spark, [("A", "", "", "1", "", "", ""), (" B", "", "", "1", "", "", "")])
    assert sorted(r.station for r in coverage.not_measured_global(two, pm).collect()) == ["A", "B"]


def test_harmonize_end_to_end_small(spark, dims):
    stations, fractions = dims
    facts = frame(spark, "measurements", [
        measurement(1, value=2.0, quality=3), measurement(2, value=4.0, quality=0),
        measurement(3, value=8.0, quality=0, method="BER"),
        measurement(4, value=None, quality=99, e="ug/l "),
        measurement(5, value=float("nan"), quality=0, day=(2024, 1, 2))])
    pm = frame(spark, "parameter_map", [mapping(0, conversion=0.5)])
    out = {r.row_seq: r for r in harmonize.harmonize(facts, pm, stations, fractions).collect()}
    assert set(out) == {2, 5}
    assert (out[2].result, out[2].lq, out[2].station, out[2].fraction) == (2.0, "=", "NL001", "EB")
    assert out[5].raw_value is None and out[5].lq is None


def test_delivery_diff_counts_repeats_and_matches_nulls(spark):
    cols = list(delivery.DELIVERY_COLUMNS)

    def rows(*rs):
        return spark.createDataFrame(rs, ", ".join(f"{c} string" for c in cols))

    old = rows(("S1", "01/01/2024", "EB", "100", "=", "1.0000", "mg/L"),   # result changes
               ("S1", "02/01/2024", "EB", "100", "=", "2.0000", "mg/L"),   # removed
               ("S2", None, "EB", "200", "", "NM", "mg/L"),                # same, null date
               ("S3", "01/01/2024", "EB", "100", "=", "3.0000", "mg/L"))   # repeated in new
    new = rows(("S1", "01/01/2024", "EB", "100", "<", "0.5000", "mg/L"),
               ("S2", None, "EB", "200", "", "NM", "mg/L"),
               ("S3", "01/01/2024", "EB", "100", "=", "3.0000", "mg/L"),
               ("S3", "01/01/2024", "EB", "100", "=", "3.0000", "mg/L"),
               ("S4", "01/01/2024", "EB", "100", "=", "4.0000", "mg/L"))   # added
    got = sorted((r.station, r.sample_date, r.lq, r.result, r.n_old, r.n_new, r.change)
                 for r in delivery.diff(old, new).collect())
    assert got == [
        ("S1", "01/01/2024", "<", "0.5000", 0, 1, "changed"),
        ("S1", "01/01/2024", "=", "1.0000", 1, 0, "changed"),
        ("S1", "02/01/2024", "=", "2.0000", 1, 0, "removed"),
        ("S3", "01/01/2024", "=", "3.0000", 1, 2, "changed"),
        ("S4", "01/01/2024", "=", "4.0000", 0, 1, "added")]
    assert delivery.diff(new, new).count() == 0


def test_month_gaps_mask_and_missing_months(spark):
    from tidemark.operators import audit
    rows = spark.createDataFrame([
        ("S1", "100", "EB", "mg/L", D(2024, 1, 5), 1.0),
        ("S1", "100", "EB", "mg/L", D(2024, 1, 20), 2.0),    # second row, same month
        ("S1", "100", "EB", "mg/L", D(2024, 12, 31), 3.0),
        ("S1", "100", "EB", "mg/L", D(2024, 6, 1), None),    # no result: month not covered
        ("S2", "200", None, "mg/L", D(2024, 3, 1), 0.0),     # null key part groups
        ("S3", "300", "EB", "mg/L", D(2024, 4, 1), None)],   # no result at all: twelve gaps
        "station string, parameter_id string, fraction string, unit_id string, "
        "sample_date date, result double")
    got = {(r.station, r.fraction): (r.n_rows, r.n_months, list(r.missing_months))
           for r in audit.month_gaps(rows.withColumn("valid", F.col("result").isNotNull())).collect()}
    assert got == {("S1", "EB"): (3, 2, list(range(2, 12))),
                   ("S2", None): (1, 1, [1, 2] + list(range(4, 13))),
                   ("S3", "EB"): (0, 0, list(range(1, 13)))}


def test_results_delivered_as_not_valid_do_not_count(spark):
    rows = spark.createDataFrame(
        [(1, "100", 0, 5.0, 5.0), (2, "100", 99, 5.0, 5.0), (3, "100", 0, -999.0, -0.999),
         (4, "100", 0, None, None), (5, " 200 ", 0, 5.0, 5.0), (6, None, 0, 5.0, 5.0)],
        "row_seq long, parameter_id string, quality int, raw_value double, result double")
    forced = spark.createDataFrame([("200",)], "parameter_id string")
    got = {r.row_seq for r in delivery.with_valid(rows, forced).where("valid").collect()}
    assert got == {1, 6}
