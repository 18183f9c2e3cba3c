"""Queries without reference SQL: brute force, round trips and laws."""

import collections

import pytest
from pyspark.sql import functions as F

from tidemark.operators import compounds, delivery
from tidemark.plans import yearly


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_case_notes_against_brute_force(spark, small):
    accepted = yearly.accepted(yearly.Tables(spark, small)).select(
        "row_seq", "station", "sample_date", "fraction", "parameter_id", "source_unit",
        "quality").collect()
    cases = collections.defaultdict(list)
    for r in accepted:
        cases[(r.station, r.sample_date, r.fraction, r.parameter_id, r.source_unit)].append(r)
    expected = {}
    for rows in cases.values():
        best = min(r.quality for r in rows)
        kept = min(r.row_seq for r in rows if r.quality == best)
        counts = collections.Counter(r.quality for r in rows)
        worse = {q: n for q, n in counts.items() if q > best}
        expected[kept] = (best, len(rows), worse, bool(worse), counts[best] - 1)
    got = {r.kept_row_seq: (r.best_quality, r.n_rows, r.worse_codes, r.has_worse, r.n_ties)
           for r in yearly.case_resolution_notes(spark, small).collect()}
    assert got == expected


def test_provenance_adds_up_to_the_compound_sums(spark, small):
    sums = {(r.parameter_id, r.station, r.sample_date): r for r in yearly.compound_sums(spark, small).collect()}
    traced = yearly.compound_provenance(spark, small).collect()
    assert len(traced) == len(sums) > 0
    for r in traced:
        total = sums[r.parameter_id, r.station, r.sample_date]
        assert sum(r.results) == pytest.approx(total.result or 0.0)
        assert max(r.qualities) == total.quality
        assert r.source_ids == sorted(r.source_ids) and len(r.results) <= total.n_sources
        assert all(r[c] is not None for c in r.asDict() if c not in ("station", "sample_date"))


def test_rule_layers_with_standard_rules_equal_one_pass(spark, small):
    a = yearly.compound_rule_layers(spark, small).collect()
    b = yearly.measured_after_compounds(spark, small).collect()
    assert collections.Counter(a) == collections.Counter(b)


def test_french_headers_rename_back_to_final_delivery(spark, small):
    fr = yearly.french_header_delivery(spark, small)
    assert fr.columns == [delivery.FRENCH_HEADERS[c] for c in delivery.FRENCH_ORDER]
    back = delivery.from_headers(fr, delivery.FRENCH_HEADERS)
    final = yearly.final_delivery(spark, small).drop("block")
    assert collections.Counter(back.collect()) == collections.Counter(final.collect())
    dutch = delivery.french_to_dutch(fr)
    assert dutch.columns[:3] == [delivery.DUTCH_HEADERS[c] for c in
                                 ("station", "fraction", "sample_date")]


def test_final_delivery_has_no_null_cells(spark, small):
    final = yearly.final_delivery(spark, small)
    nulls = final.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in final.columns])
    assert all(v == 0 for v in nulls.first())
    assert {r.block for r in final.select("block").distinct().collect()} <= {1, 2, 3, 4, 5}


def test_delivery_export_round_trip_and_rerun(spark, small, tmp_path):
    out = str(tmp_path / "delivery")
    first = yearly.delivery_export(spark, small, out_base=out)
    second = yearly.delivery_export(spark, small, out_base=out)
    final = yearly.final_delivery(spark, small).drop("block")
    assert collections.Counter(first.collect()) == collections.Counter(final.collect())
    assert collections.Counter(second.collect()) == collections.Counter(final.collect())
    runs = sorted(p.name for p in (tmp_path / "delivery" / "year=2024").iterdir())
    assert len(runs) == 2
    text = min((tmp_path / "delivery" / "year=2024" / runs[0]).glob("part-*")).read_text(
        encoding="utf-8")
    assert text.startswith("﻿Unieke identiticatie meetpunt;Datum staalname;")


def test_annual_job_covers_one_year_and_every_station(spark, small, tmp_path):
    out = yearly.annual_harmonization(spark, small, out_base=str(tmp_path / "annual"))
    rows = out.collect()
    dated = [r.sample_date for r in rows if r.sample_date]
    assert dated and all(d.endswith("/2024") for d in dated)
    stations = {r.station for r in rows if r.station and r.result != "NM"}
    have = {(r.station, r.fraction, r.parameter_id, r.unit_id) for r in rows}
    measured = [r for r in rows if r.result != "NM" and r.station]
    expected = {(r.fraction, r.parameter_id, r.unit_id) for r in measured}
    assert all((s, *e) in have for s in stations for e in expected)


def test_sorted_rank_is_a_permutation_in_order(spark, small):
    rows = yearly.sorted_measured_rows(spark, small).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.station is None, r.station or "", r.sample_date is None,
             r.sample_date or 0) for r in rows]
    assert keys == sorted(keys)


def test_default_rules_are_valid_and_independent():
    layers = compounds.rule_layers(compounds.DEFAULT_RULES)
    assert len(layers) == 1 and len(layers[0]) == 3


def test_delivery_diff_against_brute_force(spark, small):
    t = yearly.Tables(spark, small)
    names = {r.extract_name for r in t.measurements.select("extract_name").distinct().collect()}

    def arrival(name):
        _, year, seq = name.rsplit("_", 2)
        return int(year), int(seq), name

    newest = max(names, key=arrival)
    cols = delivery.DELIVERY_KEY + delivery.DELIVERY_VALUES
    old = collections.Counter(tuple(r) for r in yearly.annual_blocks(
        t, measurements=t.measurements.where(F.col("extract_name") != newest)
    ).select(*cols).collect())
    new = collections.Counter(tuple(r) for r in yearly.annual_blocks(t).select(*cols).collect())
    nk = len(delivery.DELIVERY_KEY)
    old_keys = {k[:nk] for k in old}
    new_keys = {k[:nk] for k in new}
    expected = collections.Counter()
    for row in set(old) | set(new):
        if old[row] != new[row]:
            key = row[:nk]
            change = ("added" if key not in old_keys else
                      "removed" if key not in new_keys else "changed")
            expected[(*row, old[row], new[row], change)] += 1
    got = collections.Counter(tuple(r) for r in yearly.delivery_diff(spark, small).collect())
    assert got == expected
    assert {c[-1] for c in got} == {"added", "removed", "changed"}
