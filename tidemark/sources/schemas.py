"""Explicit schemas of the input tables.

Inputs are read with these schemas instead of inference, so a file with a
drifted column type fails at the scan instead of deep inside a job.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

MEASUREMENTS = _fields(
    ("row_seq", L), ("extract_name", S), ("locatie_code", S), ("locatienaam", S),
    ("locatie_lat_etrs89", D), ("locatie_lon_etrs89", D), ("compartiment_code", S),
    ("grootheid_code", S), ("parameter_code", S), ("hoedanigheid_code", S),
    ("eenheid_code", S), ("waardebewerkings_methode_code", S),
    ("analyserende_instantie_code", S), ("bemonsteringshoogte_code", I),
    ("eventdatum", DateType()), ("eventtijd", S), ("event_resultaattijd", TimestampType()),
    ("event_waarde", D), ("event_waarde_limietsymbool", S), ("event_waarde_tekst", S),
    ("status_waarde", S), ("event_aquocode", I), ("inventarisaties_omschrijving", S),
)

LAB_RESULTS = _fields(
    ("lab_row", L), ("sheet", S), ("componentname", S), ("uhoedanigheid", S),
    ("resulttype", S), ("umeetpunt", S), ("resulttext", S),
    ("resultumeetonzekerheid", D), ("resultvalue", D), ("ueenheid", S),
    ("ugeplandedatum", S),
)

LEGACY_MEASUREMENTS = _fields(
    ("legacy_row", L), ("locoms", S), ("paroms", S), ("kwc", I), ("datum", S),
    ("tijd", S), ("waarde", S),
)

PARAMETER_MAP = _fields(
    ("map_row", L), ("parameter_code", S), ("grootheid_code", S),
    ("hoedanigheid_code", S), ("eenheid_code", S), ("parameter_id", S),
    ("unit_id", S), ("conversion", D), ("reported", S),
)

STATION_MAP = _fields(("map_row", L), ("locatie_code", S), ("station_id", S),
                      ("legacy_location", S))

FRACTION_MAP = _fields(("hoedanigheid_code", S), ("fraction", S))

LAB_STATIONS = _fields(("lab_code", S), ("station_id", S))

ASSESSMENTS = _fields(("assessment_row", L), ("station_id", S), ("parameter_id", S),
                      ("class_label", S))

LEGACY_CROSSWALK = _fields(("paroms", S), ("parameter_id", S), ("fraction", S),
                           ("unit_id", S), ("legacy_parcode", S))

REGISTRY = _fields(("code", S), ("omschrijving", S), ("cas_number", S), ("status", S))

TARGET_CATALOGUE = _fields(("parameter_id", S), ("target_name", S), ("cas_number", S),
                           ("fraction", S), ("unit_id", S))

CODE_LISTS = _fields(
    ("code_id", L), ("list_name", S), ("code", S), ("omschrijving", S), ("groep", S),
    ("dimensie", S), ("omrekenfactor", D), ("cijfercode", I),
    ("begin_geldigheid", S), ("eind_geldigheid", S),
)

TABLES = {
    "measurements": MEASUREMENTS,
    "lab_results": LAB_RESULTS,
    "legacy_measurements": LEGACY_MEASUREMENTS,
    "parameter_map": PARAMETER_MAP,
    "station_map": STATION_MAP,
    "fraction_map": FRACTION_MAP,
    "lab_stations": LAB_STATIONS,
    "assessments": ASSESSMENTS,
    "legacy_crosswalk": LEGACY_CROSSWALK,
    "registry": REGISTRY,
    "target_catalogue": TARGET_CATALOGUE,
    "code_lists": CODE_LISTS,
}
