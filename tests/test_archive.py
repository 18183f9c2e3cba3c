"""The observation archive on extract files made up for the test, in any order of arrival."""

import datetime

from pyspark.sql import functions as F

from tests.builders import frame, measurement
from tidemark.streaming.archive import read_archive, start_archiving


def row(seq, extract, hour, value=1.0, **more):
    time = None if hour is None else datetime.datetime(2025, 1, 1, hour)
    return measurement(seq, value=value) | {"extract_name": extract, "event_resultaattijd": time} | more


EXTRACTS = {
    "export_2024_0": [row(1, "export_2024_0", None), row(2, "export_2024_0", 3, 2.0),
                      row(3, "export_2024_0", 1, locatie_code="LOC2")],
    # A late row of the year before, a correction and a padded repeat of the same content.
    "export_2025_0": [row(4, "export_2025_0", 3, 4.0, locatie_code="LOC1 "),
                      row(5, "export_2025_0", 1, locatie_code="LOC2"),
                      row(6, "export_2025_0", 1, eventdatum=datetime.date(2025, 2, 1)),
                      row(7, "export_2025_0", 1, eventdatum=None),
                      row(8, "export_2025_0", 2, None, eventdatum=datetime.date(2025, 2, 1))]}


def archived(spark, folder, arrivals):
    """Archive after the extracts arrived one by one, each followed by a scheduled run."""
    for i, name in enumerate(arrivals):
        frame(spark, "measurements", EXTRACTS[name]).write.parquet(f"{folder}/inbox/part={i}")
        start_archiving(spark, f"{folder}/inbox", f"{folder}/archive",
                        f"{folder}/progress").awaitTermination()
    return f"{folder}/archive"


def test_arrival_does_not_matter(spark, tmp_path):
    first, second = EXTRACTS
    one = archived(spark, tmp_path / "one", [first, second])
    want = {(2, 2.0, 3, True), (3, 1.0, 2, False), (8, None, 2, True), (7, 1.0, 1, False)}
    other = archived(spark, tmp_path / "other", [second, first, second])
    for archive in (one, other):
        got = read_archive(spark, archive).collect()
        assert {(r.row_seq, r.event_waarde, r.n_versions, r.revised) for r in got} == want
        assert len(got) == len(want)


def test_one_year_is_read_from_its_folder(spark, tmp_path):
    archive = archived(spark, tmp_path, list(EXTRACTS))
    rows = read_archive(spark, archive, 2024)
    assert {r.row_seq for r in rows.collect()} == {2, 3}
    files = spark.read.parquet(archive).where("sample_year = 2024").select(
        F.input_file_name()).distinct().collect()
    assert files and all("/sample_year=2024/" in f[0] for f in files)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sample_year" in plan
