"""Loading delimited text: column order, records that can't be read, unknown files."""

import datetime
import gzip

import pytest

from tests.builders import frame, mapping
from tidemark.sources import delimited, schemas

SCHEMA = schemas._fields(("n", schemas.L), ("v", schemas.D), ("day", schemas.DateType()),
                         ("at", schemas.TimestampType()), ("t", schemas.S))


def test_records_are_loaded_by_column_name(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'n;v;day;at;t\n1;0.1;2024-02-29;2024-02-29T10:00:00;" x; ""y""\nz "\n2;;;;\n3;1,5;2024-01-01;;comma\n'
        "4;1;2024-02-30;;no such day\n5;1;2024-01-01\n6;1;2024-01-01;;a;b\n", encoding="utf-8")
    (folder / "b.txt").write_text("﻿t;extra;at;day;v;n\nlast;q;2024-01-01T00:00:01.5;2024-01-01;1e-3;7\n",
                                  encoding="utf-8")
    loaded = delimited.load_delimited(spark, str(folder), SCHEMA)
    assert dict(loaded.rows.dtypes)["at"] == "timestamp_ntz"
    assert sorted(tuple(r) for r in loaded.rows.collect()) == [
        (1, 0.1, datetime.date(2024, 2, 29), datetime.datetime(2024, 2, 29, 10), ' x; "y"\nz '),
        (2, None, None, None, None),
        (7, 0.001, datetime.date(2024, 1, 1), datetime.datetime(2024, 1, 1, 0, 0, 1, 500000), "last")]
    aside = loaded.unreadable.collect()
    assert sorted(r.record.strip()[0] for r in aside) == ["3", "4", "5", "6"]
    assert {r.file.rsplit("/", 1)[1] for r in aside} == {"a.csv"}
    assert "no such day" in "".join(r.record for r in aside)


def test_compressed_files_are_loaded_beside_others(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("n;v;day;at;t\n1;;;;a\n", encoding="utf-8")
    (folder / "b.csv.gz").write_bytes(gzip.compress('t;n;v;day;at\n"b\nc";2;0.1;;\n;x;;;\n'.encode()))
    loaded = delimited.load_delimited(spark, str(folder), SCHEMA)
    assert sorted((r.n, r.v, r.t) for r in loaded.rows.collect()) == [(1, None, "a"), (2, 0.1, "b\nc")]
    assert [r.record.strip() for r in loaded.unreadable.collect()] == [";x;;;"]
    (folder / "c.xlsx.gz").write_bytes(gzip.compress(b"n"))
    with pytest.raises(ValueError, match=".xlsx"):
        delimited.load_delimited(spark, str(folder), SCHEMA)


def test_unknown_files_and_missing_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.xlsx").write_text("n")
    with pytest.raises(ValueError, match=".xlsx"):
        delimited.load_delimited(spark, str(tmp_path / "a.xlsx"), SCHEMA)
    (tmp_path / "b.csv").write_text("n;v\n1;2\n")
    with pytest.raises(ValueError, match="no columns"):
        delimited.load_delimited(spark, str(tmp_path / "b.csv"), SCHEMA)


def test_mapping_sheets_serve_as_tables(spark, tmp_path):
    want = frame(spark, "parameter_map", [mapping(0, unit="mg/l, as N"), mapping(1, p=" P2", reported="N")])
    want.write.csv(str(tmp_path / "parameter_map"), header=True, ignoreLeadingWhiteSpace=False)
    tables = delimited.DelimitedTables(spark, str(tmp_path))
    assert sorted(map(tuple, tables.parameter_map.collect())) == sorted(map(tuple, want.collect()))
    assert tables.loaded["parameter_map"].unreadable.count() == 0
