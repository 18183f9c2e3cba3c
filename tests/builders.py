"""Small made-up input tables for operator tests."""

import datetime

from tidemark.sources import schemas


def rows_for(schema, rows):
    """Fill missing columns with None; ``rows`` are dicts."""
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def frame(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame(rows_for(schema, rows), schema)


def measurement(row_seq, code="LOC1", p="P1", g="CONCTTE", h="NVT", e="ug/l",
                day=(2024, 1, 1), value=1.0, quality=0, method=None, symbol=None):
    return {"row_seq": row_seq, "extract_name": "export_2024_0", "locatie_code": code,
            "parameter_code": p, "grootheid_code": g, "hoedanigheid_code": h,
            "eenheid_code": e, "waardebewerkings_methode_code": method,
            "eventdatum": None if day is None else datetime.date(*day),
            "event_waarde": value, "event_waarde_limietsymbool": symbol,
            "event_aquocode": quality, "bemonsteringshoogte_code": -100}


def mapping(map_row, p="P1", g="CONCTTE", h="NVT", e="ug/l", pid="100", unit="µg/L",
            conversion=1.0, reported=None):
    return {"map_row": map_row, "parameter_code": p, "grootheid_code": g,
            "hoedanigheid_code": h, "eenheid_code": e, "parameter_id": pid,
            "unit_id": unit, "conversion": conversion, "reported": reported}
