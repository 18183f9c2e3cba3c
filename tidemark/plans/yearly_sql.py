"""Reference SQL (DuckDB) for the yearly job's queries; see ``sqltext``."""

from tidemark.plans.sqltext import (AFTER_COMPOUNDS_CTE, DELIVERY_CTE, GROUPS_CTE, KEY,
                                    MAPPED_CTE, fmt4, out_text, st)


def _local_nm(src: str, p: str) -> str:
    """CTEs ``{p}_nm``: NM rows for the expected triples each station of ``src`` lacks."""
    return f"""
{p}_tri AS (
  SELECT {st('station')} AS station, {out_text('fraction')} AS fraction, parameter_id,
         {out_text('unit_id')} AS unit_id FROM {src}
),
{p}_expected AS (SELECT DISTINCT fraction, parameter_id, unit_id FROM {p}_tri),
{p}_present AS (SELECT DISTINCT * FROM {p}_tri WHERE station <> ''),
{p}_stations AS (SELECT DISTINCT station FROM {p}_present),
{p}_nm AS (
  SELECT s.station, '' AS sample_date, e.fraction, coalesce(e.parameter_id, '') AS parameter_id,
         '=' AS lq, 'NM' AS result, e.unit_id
  FROM {p}_stations s CROSS JOIN {p}_expected e
  WHERE NOT EXISTS (
    SELECT 1 FROM {p}_present pr WHERE pr.station = s.station AND pr.fraction = e.fraction
      AND pr.parameter_id IS NOT DISTINCT FROM e.parameter_id AND pr.unit_id = e.unit_id)
)"""


def _global_nm(src: str) -> str:
    return f"""
nm_pairs AS (
  SELECT DISTINCT {st('parameter_id')} AS pid, {st('unit_id')} AS uid FROM parameter_map
  WHERE reported = 'N' AND parameter_id IS NOT NULL
),
g_stations AS (SELECT DISTINCT {st('station')} AS station FROM {src} WHERE {st('station')} <> ''),
g_stations2 AS (
  SELECT station FROM g_stations
  UNION ALL SELECT 'DEFAULT' WHERE NOT EXISTS (SELECT 1 FROM g_stations)
),
global_nm AS (
  SELECT station, '' AS sample_date, '' AS fraction, pid AS parameter_id, '=' AS lq,
         'NM' AS result, coalesce(uid, '') AS unit_id
  FROM g_stations2 CROSS JOIN nm_pairs
)"""


def _lab_date(x: str) -> str:
    t = st(x)
    return f"""coalesce(
  CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
       THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
       THEN CAST(try_strptime({t}, '%d/%m/%Y %H:%M') AS DATE) END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"""


def _lab_cte(year: int) -> str:
    return f"""
lab_dated AS (
  SELECT l.*, {_lab_date('ugeplandedatum')} AS d, {st('umeetpunt')} AS code FROM lab_results l
),
lab_rows AS (
  SELECT coalesce(s.station_id, '') AS station, strftime(d, '%d/%m/%Y') AS sample_date,
         CASE WHEN {st('uhoedanigheid')} = 'NVT' THEN 'EB'
              ELSE coalesce({st('uhoedanigheid')}, '') END AS fraction,
         '1439' AS parameter_id,
         CASE WHEN resulttext LIKE '%<%' THEN '<' WHEN resulttext IS NOT NULL THEN '='
              ELSE '' END AS lq,
         coalesce({fmt4('resultvalue')}, '') AS result, 'µg/L' AS unit_id
  FROM lab_dated LEFT JOIN lab_stations s ON lab_dated.code = s.lab_code
  WHERE year(d) = {year}
)"""


LAB_CTE = _lab_cte(2024)

MANUAL_CTE = f"""
am_units AS (
  SELECT pid, unit_id FROM (
    SELECT {st('parameter_id')} AS pid, unit_id,
           row_number() OVER (PARTITION BY {st('parameter_id')} ORDER BY map_row) AS rn
    FROM parameter_map WHERE reported = 'AM') WHERE rn = 1
),
manual_rows AS (
  SELECT coalesce({st('a.station_id')}, '') AS station, '31/12/2024' AS sample_date,
         '' AS fraction, am.pid AS parameter_id, '' AS lq, a.class_label AS result,
         coalesce(am.unit_id, '') AS unit_id
  FROM assessments a JOIN am_units am ON {st('a.parameter_id')} = am.pid
  WHERE a.class_label IS NOT NULL
)"""

HARMONIZED_MEASUREMENTS_SQL = f"WITH {MAPPED_CTE} SELECT * FROM harmonized"

ACCEPTED_MEASUREMENTS_SQL = """
SELECT row_seq, event_aquocode, waardebewerkings_methode_code FROM measurements
WHERE waardebewerkings_methode_code IS DISTINCT FROM 'BER'
  AND event_aquocode IN (0, 3, 90, 99)"""

HEIGHT_FILTERED_MEASUREMENTS_SQL = """
SELECT row_seq, bemonsteringshoogte_code FROM measurements
WHERE waardebewerkings_methode_code IS DISTINCT FROM 'BER'
  AND event_aquocode IN (0, 3, 90, 99) AND bemonsteringshoogte_code = -100"""

PARAMETER_LOOKUP_SQL = f"""WITH {MAPPED_CTE}
SELECT row_seq, parameter_id, unit_id, conversion FROM m1"""

FIRST_ROW_PER_KEY_SQL = f"""
SELECT map_row, parameter_code, grootheid_code, hoedanigheid_code, eenheid_code,
       parameter_id, unit_id, conversion, reported
FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(st(k) for k in KEY)}
                                   ORDER BY map_row) AS rn FROM parameter_map)
WHERE rn = 1"""

FORCED_NOT_VALID_IDS_SQL = f"""
SELECT DISTINCT {st('parameter_id')} AS parameter_id FROM parameter_map
WHERE reported = 'SNV' AND parameter_id IS NOT NULL AND {st('parameter_id')} <> ''"""

MAPPING_FLAG_SPLIT_SQL = """
SELECT map_row, parameter_id, reported,
       CASE WHEN reported = 'N' THEN 'not_measured' WHEN reported = 'SK' THEN 'skipped'
            WHEN reported = 'AM' THEN 'manual' ELSE 'measured' END AS role,
       coalesce(reported = 'SR', false) AS compound_source,
       coalesce(reported = 'SNV', false) AS force_nv
FROM parameter_map"""

CASE_RESOLUTION_LABELS_SQL = f"""WITH {MAPPED_CTE},
rows AS (SELECT * FROM mapped WHERE method IS DISTINCT FROM 'BER'),
ranked AS (
  SELECT *,
    min(CASE WHEN quality IN (0, 3, 90, 99) THEN quality END) OVER w AS best_quality,
    row_number() OVER (PARTITION BY station, sample_date, fraction, parameter_id, source_unit
                       ORDER BY CASE WHEN quality IN (0, 3, 90, 99) THEN 0 ELSE 1 END,
                                quality, row_seq) AS rk
  FROM rows
  WINDOW w AS (PARTITION BY station, sample_date, fraction, parameter_id, source_unit)
)
SELECT row_seq, station, fraction, parameter_id, quality,
       CASE WHEN quality IS NULL OR quality NOT IN (0, 3, 90, 99) THEN 'invalid'
            WHEN rk = 1 THEN 'kept' WHEN quality = best_quality THEN 'tie'
            ELSE 'superseded' END AS label,
       best_quality
FROM ranked"""

COMPOUND_SUMS_SQL = f"""WITH {MAPPED_CTE}, {GROUPS_CTE.lstrip()}
SELECT target AS parameter_id, station, sample_date, result, raw_sum, quality, lq, fraction,
       unit_id, source_unit, n_rows AS n_sources
FROM cgroups WHERE complete"""

INCOMPLETE_COMPOUND_GROUPS_SQL = f"""WITH {MAPPED_CTE}, {GROUPS_CTE.lstrip()}
SELECT target, station, sample_date, available,
       list_sort(list_filter(sources, lambda s: NOT list_contains(available, s))) AS missing,
       CAST(len(available) AS INTEGER) AS n_available, CAST(n_expected AS INTEGER) AS n_expected,
       n_rows
FROM cgroups WHERE NOT complete"""

COMPOUND_CONFLICTS_SQL = f"""WITH {MAPPED_CTE}, {GROUPS_CTE.lstrip()}
SELECT * FROM (
  SELECT target, station, sample_date, lq_list, quality_list, unit_list,
         n_rows - len(available) AS extra_rows, len(lq_list) > 1 AS mixed_lq,
         len(quality_list) > 1 AS mixed_quality, len(unit_list) > 1 AS mixed_unit
  FROM cgroups WHERE complete)
WHERE mixed_lq OR mixed_quality OR mixed_unit OR extra_rows > 0"""

MEASURED_AFTER_COMPOUNDS_SQL = f"""WITH {MAPPED_CTE}, {AFTER_COMPOUNDS_CTE.lstrip()}
SELECT * EXCLUDE (n_sentinels) FROM after_compounds"""

LEAKED_SENTINEL_RESULTS_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()}
SELECT station, sample_date, fraction, parameter_id, unit_id, derived, result, n_sentinels
FROM after_compounds
WHERE n_sentinels > 0 AND result <> -999 AND quality IS DISTINCT FROM 99
  AND {st('parameter_id')} NOT IN (SELECT pid FROM snv)"""

MEASURED_DELIVERY_ROWS_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()}
SELECT * FROM measured_delivery"""

RESULT_FORMATTING_SQL = f"""WITH {MAPPED_CTE}
SELECT row_seq, CASE WHEN quality = 99 THEN 'NV' WHEN result = -999 THEN 'NV'
                     WHEN result IS NULL THEN '' ELSE {fmt4('result')} END AS text
FROM harmonized"""

LENIENT_COMPOUND_SUMS_SQL = f"""WITH {MAPPED_CTE}, {GROUPS_CTE.lstrip()}
SELECT r.target AS parameter_id, h.station, h.sample_date, h.fraction, h.unit_id,
       h.source_unit, h.conversion, coalesce(sum(h.result), 0) AS result,
       count(*) AS n_sources,
       list_sort(list(DISTINCT h.quality) FILTER (WHERE h.quality IS NOT NULL)) AS quality_list,
       CASE WHEN bool_or(h.lq = '<') THEN '<' WHEN bool_or(h.lq = '=') THEN '=' END AS lq
FROM harmonized h JOIN rules r ON h.parameter_id = r.source
GROUP BY r.target, h.station, h.sample_date, h.fraction, h.unit_id, h.source_unit,
         h.conversion"""

NOT_MEASURED_GLOBAL_ROWS_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()},
{_global_nm('measured_delivery').lstrip()}
SELECT * FROM global_nm"""

NOT_MEASURED_LOCAL_ROWS_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()},
{_local_nm('measured_delivery', 'loc').lstrip()}
SELECT * FROM loc_nm"""

NOT_MEASURED_TABLE_SQL = f"""
SELECT DISTINCT 'DEFAULT' AS station, '' AS date, '' AS fraction,
       {st('parameter_id')} AS parameter_id, coalesce({st('unit_id')}, '') AS unit_id,
       'NM' AS result
FROM parameter_map WHERE reported = 'N' AND parameter_id IS NOT NULL"""

STATION_COVERAGE_REPORT_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()},
{_local_nm('measured_delivery', 'loc').lstrip()}
SELECT s.station, (SELECT count(*) FROM loc_expected) AS n_expected,
       coalesce(p.n, 0) AS n_present,
       (SELECT count(*) FROM loc_expected) - coalesce(p.n, 0) AS n_missing,
       coalesce(mi.missing, []) AS missing
FROM loc_stations s
LEFT JOIN (SELECT station, count(*) AS n FROM loc_present GROUP BY station) p USING (station)
LEFT JOIN (SELECT station, list_sort(list(DISTINCT parameter_id)) AS missing
           FROM loc_nm GROUP BY station) mi USING (station)"""

MANUAL_ASSESSMENT_ROWS_SQL = f"WITH {MANUAL_CTE} SELECT * FROM manual_rows"

SKIPPED_ASSESSMENTS_SQL = f"""WITH {MANUAL_CTE}
SELECT assessment_row, station_id, parameter_id,
       CASE WHEN {st('parameter_id')} NOT IN (SELECT pid FROM am_units WHERE pid IS NOT NULL)
                 OR {st('parameter_id')} IS NULL THEN 'unknown_parameter'
            ELSE 'no_label' END AS reason
FROM assessments
WHERE {st('parameter_id')} NOT IN (SELECT pid FROM am_units WHERE pid IS NOT NULL)
   OR {st('parameter_id')} IS NULL OR class_label IS NULL"""

LAB_FEED_ROWS_SQL = f"WITH {LAB_CTE} SELECT * FROM lab_rows"

LAB_DATE_PARSING_SQL = f"""
SELECT lab_row, {_lab_date('ugeplandedatum')} AS sample_date,
       CAST(CASE
         WHEN regexp_full_match({st('ugeplandedatum')}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
              AND try_strptime({st('ugeplandedatum')}, '%d-%m-%Y') IS NOT NULL THEN 1
         WHEN regexp_full_match({st('ugeplandedatum')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime({st('ugeplandedatum')}, '%Y-%m-%d') IS NOT NULL THEN 2
         WHEN regexp_full_match({st('ugeplandedatum')},
                                '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
              AND try_strptime({st('ugeplandedatum')}, '%d/%m/%Y %H:%M') IS NOT NULL THEN 3
         WHEN regexp_full_match({st('ugeplandedatum')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              AND try_strptime({st('ugeplandedatum')}, '%m/%d/%Y') IS NOT NULL THEN 4
       END AS INTEGER) AS format
FROM lab_results"""

LAB_STATION_MISSES_SQL = f"""
SELECT {st('umeetpunt')} AS umeetpunt, count(*) AS n_rows, min(ugeplandedatum) AS first_date,
       max(ugeplandedatum) AS last_date
FROM lab_results
WHERE {st('umeetpunt')} NOT IN (SELECT lab_code FROM lab_stations)
GROUP BY 1"""

COMBINED_MEASURED_AND_LAB_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()}, {LAB_CTE.lstrip()}
SELECT *, 'measured' AS source FROM measured_delivery
UNION ALL SELECT *, 'lab' FROM lab_rows"""

def _year_delivery(year: int, rows: str = "true") -> str:
    """The delivery of one year, from the measurements that meet the condition ``rows``."""
    return f"""WITH measurements AS (
  SELECT * FROM main.measurements WHERE year(eventdatum) = {year} AND {rows}
),
{MAPPED_CTE.lstrip()}, {DELIVERY_CTE.lstrip()}, {_lab_cte(year).lstrip()},
{MANUAL_CTE.lstrip()},
first3 AS (
  SELECT * FROM measured_delivery UNION ALL SELECT * FROM lab_rows
  UNION ALL SELECT * FROM manual_rows WHERE {year} = 2024
),
{_global_nm('first3').lstrip()},
{_local_nm('first3', 'fin').lstrip()},
blocks AS (
  SELECT *, 1 AS block FROM measured_delivery
  UNION ALL SELECT *, 2 FROM lab_rows
  UNION ALL SELECT *, 3 FROM manual_rows WHERE {year} = 2024
  UNION ALL SELECT *, 4 FROM global_nm
  UNION ALL SELECT *, 5 FROM fin_nm
)
SELECT {out_text('station')} AS station, {out_text('sample_date')} AS sample_date,
       {out_text('fraction')} AS fraction, {out_text('parameter_id')} AS parameter_id,
       {out_text('lq')} AS lq, {out_text('result')} AS result, {out_text('unit_id')} AS unit_id,
       block
FROM blocks"""


FINAL_DELIVERY_SQL = _year_delivery(2024)

# Sample dates lie in these three years.
DELIVERY_BACKFILL_SQL = " UNION ALL ".join(
    f"""SELECT {y} AS reporting_year, * FROM ({_year_delivery(y)})
WHERE EXISTS (SELECT 1 FROM measurements WHERE year(eventdatum) = {y})""" for y in (2022, 2023, 2024))

SILENT_STATION_ROWS_SQL = f"""WITH reported AS (
  SELECT * FROM ({FINAL_DELIVERY_SQL}) WHERE block <= 3),
silent AS (
  SELECT DISTINCT {st('station_id')} AS station FROM station_map
  WHERE {st('station_id')} <> '' AND {st('station_id')} NOT IN (SELECT station FROM reported)),
combinations AS (
  SELECT * FROM (SELECT DISTINCT '' AS fraction, {st('parameter_id')} AS parameter_id,
                        coalesce({st('unit_id')}, '') AS unit_id
                 FROM parameter_map WHERE reported = 'N' AND parameter_id IS NOT NULL)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT fraction, parameter_id, unit_id FROM reported))
SELECT station, '' AS sample_date, fraction, parameter_id, '=' AS lq, 'NM' AS result, unit_id
FROM silent, combinations"""

DELIVERY_EXPORT_SQL = f"""WITH final AS ({FINAL_DELIVERY_SQL})
SELECT station, sample_date, fraction, parameter_id, lq, result, unit_id FROM final"""

SORTED_MEASURED_ROWS_SQL = f"""WITH {MAPPED_CTE}, {AFTER_COMPOUNDS_CTE.lstrip()}
SELECT station, sample_date, parameter_id, fraction, result, quality,
       row_number() OVER (ORDER BY station NULLS LAST, sample_date NULLS LAST,
         parameter_id IS NULL, NOT regexp_full_match(parameter_id, '[0-9]{{1,38}}'),
         CASE WHEN regexp_full_match(parameter_id, '[0-9]{{1,38}}')
              THEN CAST(parameter_id AS DECIMAL(38, 0)) END NULLS LAST,
         parameter_id NULLS LAST, fraction NULLS LAST, result NULLS LAST,
         quality NULLS LAST) AS rank
FROM after_compounds"""

REPORTING_YEAR_SCAN_SQL = """
SELECT row_seq, extract_name,
       TRY_CAST(regexp_extract(extract_name, '([0-9]{4})', 1) AS INTEGER) AS extract_year,
       TRY_CAST(regexp_extract(extract_name, '([0-9]{4})', 1) AS INTEGER) > year(eventdatum)
         AS late,
       eventdatum
FROM measurements
WHERE eventdatum >= DATE '2024-01-01' AND eventdatum < DATE '2025-01-01'"""



DELIVERY_SUMMARY_SQL = f"""WITH final AS ({FINAL_DELIVERY_SQL})
SELECT block, count(*) AS n_rows,
       count(DISTINCT CASE WHEN station <> '' THEN station END) AS n_stations,
       count(DISTINCT CASE WHEN parameter_id <> '' THEN parameter_id END) AS n_parameters,
       count(*) FILTER (WHERE result = 'NV') AS n_not_valid,
       count(*) FILTER (WHERE result = 'NM') AS n_not_measured,
       count(*) FILTER (WHERE result = '') AS n_blank_result
FROM final GROUP BY block"""

# The final delivery under the French header profile (column order unchanged).
FRENCH_HEADER_DELIVERY_SQL = f"""WITH final AS ({FINAL_DELIVERY_SQL})
SELECT station AS "Identitication unique de la station",
       sample_date AS "Date de prélévement",
       fraction AS "Fraction analysée",
       parameter_id AS "Identification unique du paramètre mesuré",
       lq AS "Gestion de la Limite de Quantification",
       result AS "Résultat",
       unit_id AS "Identification unique de l'unité"
FROM final"""

# The yearly job returns the seven text columns as written.
ANNUAL_HARMONIZATION_SQL = DELIVERY_EXPORT_SQL

# With the standard rules no rule reads another rule's target, so applying
# them in dependency layers gives the one-pass result.
COMPOUND_RULE_LAYERS_SQL = MEASURED_AFTER_COMPOUNDS_SQL

_CASE = "station, sample_date, fraction, parameter_id, source_unit"

CASE_RESOLUTION_NOTES_SQL = f"""WITH {MAPPED_CTE},
per_code AS (
  SELECT {_CASE}, quality, count(*) AS n, min(row_seq) AS first_seq
  FROM accepted GROUP BY {_CASE}, quality
),
ranked AS (
  SELECT *, min(quality) OVER (PARTITION BY {_CASE}) AS best FROM per_code
)
SELECT {_CASE}, min(quality) AS best_quality,
       min(first_seq) FILTER (WHERE quality = best) AS kept_row_seq,
       CAST(sum(n) AS BIGINT) AS n_rows,
       coalesce(map_from_entries(list({{'k': quality, 'v': n}}) FILTER (WHERE quality > best)),
                MAP {{}}) AS worse_codes,
       bool_or(quality > best) AS has_worse,
       CAST(sum(n) FILTER (WHERE quality = best) - 1 AS BIGINT) AS n_ties
FROM ranked
GROUP BY {_CASE}"""

_DIFF_COLS = "station, sample_date, fraction, parameter_id, unit_id, lq, result"
_DIFF_KEY = "station, sample_date, fraction, parameter_id, unit_id"

# What the newest extract (by year, then sequence number, then name) changes in
# the year's delivery: the delivery without that extract against the one with it.
DELIVERY_DIFF_SQL = f"""WITH d_newest AS (
  SELECT extract_name FROM main.measurements
  ORDER BY TRY_CAST(regexp_extract(extract_name, '([0-9]{{4}})', 1) AS INTEGER) DESC NULLS LAST,
           TRY_CAST(regexp_extract(extract_name, '_([0-9]+)$', 1) AS INTEGER) DESC NULLS LAST,
           extract_name DESC
  LIMIT 1
),
d_old AS ({_year_delivery(2024, "extract_name <> (SELECT extract_name FROM d_newest)")}),
d_new AS ({FINAL_DELIVERY_SQL}),
d_counts AS (
  SELECT {_DIFF_COLS}, CAST(sum(o) AS BIGINT) AS n_old, CAST(sum(n) AS BIGINT) AS n_new
  FROM (SELECT {_DIFF_COLS}, 1 AS o, 0 AS n FROM d_old
        UNION ALL SELECT {_DIFF_COLS}, 0 AS o, 1 AS n FROM d_new)
  GROUP BY {_DIFF_COLS}
),
d_keyed AS (
  SELECT *, sum(n_old) OVER (PARTITION BY {_DIFF_KEY}) AS key_old,
            sum(n_new) OVER (PARTITION BY {_DIFF_KEY}) AS key_new
  FROM d_counts
)
SELECT {_DIFF_COLS}, n_old, n_new,
       CASE WHEN key_old = 0 THEN 'added' WHEN key_new = 0 THEN 'removed' ELSE 'changed' END
         AS change
FROM d_keyed WHERE n_old <> n_new"""
