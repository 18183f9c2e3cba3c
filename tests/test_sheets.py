"""Header promotion on a made-up sheet export with title lines above the header."""

from tidemark.sources.sheets import promote_header, read_sheet


def test_promote_header_drops_preamble(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    # Made-up export: two title lines, a header, three data lines.
    path.write_text("Export of station data;;\nGenerated for a test;;\n"
                    " code ;name;value\nA;Alpha;1\nB;Beta;2\nC;;3\n", encoding="utf-8")
    out = promote_header(read_sheet(spark, str(path)), 2)
    assert out.columns == ["code", "name", "value"]
    assert [tuple(r) for r in out.collect()] == [("A", "Alpha", "1"), ("B", "Beta", "2"),
                                                 ("C", None, "3")]


def test_bare_title_keeps_all_columns(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    # Made-up export: a title without separators and a blank line above the header.
    path.write_text('Station data\n\ncode;name;value\nA;"Al;pha";1\n\nB\n', encoding="utf-8")
    out = promote_header(read_sheet(spark, str(path)), 2)
    assert out.columns == ["code", "name", "value"]
    assert [tuple(r) for r in out.collect()] == [("A", "Al;pha", "1"), ("B", None, None)]
