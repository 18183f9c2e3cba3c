"""Reference SQL (DuckDB) for the audit queries; see ``sqltext``."""

from tidemark.plans.sqltext import KEY, LOOKUP_CTE, MAPPED_CTE, st

_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DATASET_SUMMARY_SQL = f"""WITH {MAPPED_CTE}
SELECT count(*) AS n_rows,
       count(DISTINCT {{'p': parameter_id, 'f': fraction, 'u': unit_id}}) AS n_combinations,
       count(DISTINCT station) AS n_stations, count(DISTINCT fraction) AS n_fractions
FROM harmonized"""

STAGE_ROW_COUNTS_SQL = f"""WITH {MAPPED_CTE},
method AS (SELECT * FROM m3 WHERE waardebewerkings_methode_code IS DISTINCT FROM 'BER'),
counts AS (
  SELECT 'load' AS stage, 1 AS seq, (SELECT count(*) FROM measurements) AS rows_out
  UNION ALL SELECT 'parameter_lookup', 2, (SELECT count(*) FROM m1)
  UNION ALL SELECT 'station_lookup', 3, (SELECT count(*) FROM m2)
  UNION ALL SELECT 'fraction_lookup', 4, (SELECT count(*) FROM m3)
  UNION ALL SELECT 'method_filter', 5, (SELECT count(*) FROM method)
  UNION ALL SELECT 'quality_filter', 6, (SELECT count(*) FROM accepted)
  UNION ALL SELECT 'case_resolution', 7, (SELECT count(*) FROM harmonized)
),
io AS (SELECT stage, seq, coalesce(lag(rows_out) OVER (ORDER BY seq), 0) AS rows_in, rows_out
       FROM counts)
SELECT stage, CAST(seq AS INTEGER) AS seq, rows_in, rows_out, rows_out - rows_in AS change,
       CASE WHEN rows_in <> 0 THEN 100.0 * (rows_out - rows_in) / rows_in END AS pct_change
FROM io"""

UNUSED_MAPPING_KEYS_SQL = f"""WITH {LOOKUP_CTE.lstrip()}
SELECT {', '.join(f'k_{k} AS {k}' for k in KEY)}, parameter_id FROM lk
WHERE NOT EXISTS (
  SELECT 1 FROM measurements m
  WHERE {' AND '.join(f"{st('m.' + k)} IS NOT DISTINCT FROM lk.k_{k}" for k in KEY)})"""

REPEATED_MAPPING_KEYS_SQL = f"""
SELECT * , len(targets) > 1 OR first_target IS NULL AS conflict FROM (
  SELECT {', '.join(f'{st(k)} AS {k}' for k in KEY)}, count(*) AS n_rows,
         list_sort(list(DISTINCT parameter_id) FILTER (WHERE parameter_id IS NOT NULL))
           AS targets,
         CAST(len(list(DISTINCT parameter_id) FILTER (WHERE parameter_id IS NOT NULL))
              AS INTEGER) AS n_targets,
         arg_min({{'v': parameter_id}}, map_row).v AS first_target
  FROM parameter_map GROUP BY ALL HAVING count(*) > 1)"""

CODES_LOST_BY_FILTER_SQL = f"""WITH {MAPPED_CTE}
SELECT parameter_id, count(*) AS n_rows_before,
       list_sort(list(DISTINCT quality) FILTER (WHERE quality IS NOT NULL)) AS codes
FROM mapped GROUP BY parameter_id
HAVING count(*) FILTER (WHERE method IS DISTINCT FROM 'BER'
                          AND quality IN (0, 3, 90, 99)) = 0"""

SAME_DAY_DUPLICATES_SQL = f"""WITH {MAPPED_CTE}
SELECT station, quantity AS grootheid_code, parameter_id, fraction, sample_date AS eventdatum,
       quality, source_unit AS eenheid_code, count(*) AS n_rows
FROM accepted GROUP BY ALL HAVING count(*) > 1"""

SERIES_PROFILE_SQL = f"""WITH {MAPPED_CTE}
SELECT station, quantity AS grootheid_code, parameter_id, fraction, quality,
       source_unit AS eenheid_code, count(*) AS n_rows,
       count(DISTINCT sample_date) AS n_dates, min(sample_date) AS first_date,
       max(sample_date) AS last_date
FROM accepted GROUP BY ALL"""

_SERIES_SAME_DAY = """
per_day AS (
  SELECT station, parameter_id, fraction, quality, source_unit, sample_date, count(*) AS n
  FROM accepted GROUP BY ALL
),
series AS (
  SELECT station, parameter_id, fraction, quality, source_unit AS eenheid_code,
         sum(n) AS n_rows, count(sample_date) AS n_dates,
         count(*) FILTER (WHERE sample_date IS NOT NULL AND n > 1) AS same_day_days,
         min(sample_date) AS first_date, max(sample_date) AS last_date
  FROM per_day GROUP BY station, parameter_id, fraction, quality, source_unit
)"""

SERIES_SAME_DAY_PROFILE_SQL = f"""WITH {MAPPED_CTE}, {_SERIES_SAME_DAY.lstrip()}
SELECT station, parameter_id, fraction, quality, eenheid_code, CAST(n_rows AS BIGINT) AS n_rows,
       n_dates, same_day_days, same_day_days > 0 AS has_same_day, first_date, last_date
FROM series"""

QUALITY_ROLLUP_COUNTS_SQL = f"""WITH {MAPPED_CTE}, {_SERIES_SAME_DAY.lstrip()}
SELECT station, quality, fraction,
       CAST(bit_count(CAST(GROUPING(station, quality, fraction) AS INTEGER)) AS INTEGER)
         AS level,
       count(*) AS n_series, count(DISTINCT parameter_id) AS n_parameters,
       count(*) FILTER (WHERE same_day_days > 0) AS n_same_day
FROM series GROUP BY ROLLUP (station, quality, fraction)"""

TOP_PARAMETERS_PER_STATION_SQL = f"""WITH {MAPPED_CTE},
counts AS (SELECT station, parameter_id, count(*) AS n_rows FROM harmonized GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY station ORDER BY n_rows DESC, parameter_id IS NULL,
      NOT regexp_full_match(parameter_id, '[0-9]{{1,38}}'),
      CASE WHEN regexp_full_match(parameter_id, '[0-9]{{1,38}}')
           THEN CAST(parameter_id AS DECIMAL(38, 0)) END NULLS LAST,
      parameter_id) AS INTEGER) AS rank
  FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

_LEFT_LOOKUP = f"""
lk_left AS (
  SELECT m.*, lk.parameter_id, lk.map_row AS lk_row FROM measurements m
  LEFT JOIN lk ON {' AND '.join(f"{st('m.' + k)} IS NOT DISTINCT FROM lk.k_{k}" for k in KEY)}
)"""

PARAMETER_ROW_COUNTS_SQL = f"""WITH {LOOKUP_CTE.lstrip()}, {_LEFT_LOOKUP.lstrip()}
SELECT parameter_id, count(*) AS n_rows FROM lk_left GROUP BY parameter_id"""

LOOKUP_MISSES_SQL = f"""WITH {LOOKUP_CTE.lstrip()}, {_LEFT_LOOKUP.lstrip()},
flags AS (
  SELECT parameter_id IS NOT NULL AS mapped,
         EXISTS (SELECT 1 FROM station_map s
                 WHERE s.locatie_code IS NOT DISTINCT FROM lk_left.locatie_code) AS has_station,
         EXISTS (SELECT 1 FROM fraction_map f
                 WHERE f.hoedanigheid_code = {st('lk_left.hoedanigheid_code')}
                   AND f.fraction IS NOT NULL) AS has_fraction
  FROM lk_left
)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE NOT mapped) AS no_parameter,
       count(*) FILTER (WHERE mapped AND NOT has_station) AS no_station,
       count(*) FILTER (WHERE mapped AND NOT has_fraction) AS no_fraction
FROM flags"""

UNKNOWN_QUALITY_CODES_SQL = f"""
SELECT event_aquocode AS quality, count(*) AS n_rows FROM measurements
WHERE event_aquocode IS NOT NULL AND event_aquocode NOT IN (
  SELECT TRY_CAST({st('code')} AS INTEGER) FROM code_lists
  WHERE list_name = 'kwaliteitscode' AND TRY_CAST({st('code')} AS INTEGER) IS NOT NULL)
GROUP BY event_aquocode"""

_SPLIT = """
combos AS (
  SELECT DISTINCT locatie_code, parameter_code, grootheid_code, hoedanigheid_code, eenheid_code
  FROM measurements
),
split AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM parameter_map p
    WHERE p.parameter_code IS NOT DISTINCT FROM c.parameter_code
      AND p.grootheid_code IS NOT DISTINCT FROM c.grootheid_code
      AND p.hoedanigheid_code IS NOT DISTINCT FROM c.hoedanigheid_code) AS mapped
  FROM combos c
)"""

MAPPED_UNMAPPED_SPLIT_SQL = f"WITH {_SPLIT.lstrip()} SELECT * FROM split"

MAPPING_COVERAGE_COUNTS_SQL = f"""WITH {_SPLIT.lstrip()}
SELECT locatie_code, count(*) FILTER (WHERE mapped) AS n_mapped,
       count(*) FILTER (WHERE NOT mapped) AS n_unmapped,
       count(*) FILTER (WHERE mapped) / count(*) AS share_mapped
FROM split GROUP BY locatie_code"""

NOT_MEASURED_MAPPING_SUMMARY_SQL = """
SELECT parameter_id, unit_id, count(*) AS n_rows FROM parameter_map WHERE reported = 'N'
GROUP BY parameter_id, unit_id"""

DISTINCT_SOURCE_COMBINATIONS_SQL = f"""
SELECT {', '.join(f"coalesce({st(k)}, '<missing>') AS {k}" for k in KEY)}, count(*) AS n_rows
FROM measurements GROUP BY ALL"""

LOOKUP_BY_PARAMETER_CODE_SQL = """
SELECT m.row_seq, p.map_row, p.parameter_id FROM measurements m
LEFT JOIN parameter_map p ON m.parameter_code IS NOT DISTINCT FROM p.parameter_code"""

_FALLBACK = f"""
fb AS (
  SELECT q, parameter_id AS fallback_id FROM (
    SELECT {st('grootheid_code')} AS q, parameter_id,
           row_number() OVER (PARTITION BY {st('grootheid_code')} ORDER BY map_row) AS rn
    FROM parameter_map) WHERE rn = 1 AND q IN ('GELDHD', 'HH', 'T', 'pH')
),
fallback AS (
  SELECT l.row_seq, l.parameter_id AS primary_id, fb.fallback_id,
         coalesce(l.parameter_id, fb.fallback_id) AS parameter_id
  FROM lk_left l LEFT JOIN fb ON {st('l.grootheid_code')} = fb.q
)"""

QUANTITY_FALLBACK_LOOKUP_SQL = f"""WITH {LOOKUP_CTE.lstrip()}, {_LEFT_LOOKUP.lstrip()},
{_FALLBACK.lstrip()}
SELECT * FROM fallback"""

DROP_UNMAPPED_ROWS_SQL = f"""WITH {LOOKUP_CTE.lstrip()}, {_LEFT_LOOKUP.lstrip()},
{_FALLBACK.lstrip()}
SELECT row_seq, parameter_id FROM fallback WHERE parameter_id IS NOT NULL"""

_PARSED = f"""CASE WHEN regexp_matches(replace({st('event_waarde_tekst')}, ',', '.'), '{_NUM}')
  THEN TRY_CAST(replace({st('event_waarde_tekst')}, ',', '.') AS DOUBLE) END"""

RESULT_TEXT_PARSING_SQL = f"""
SELECT row_seq, parsed,
       CASE WHEN parsed IS NULL AND event_waarde IS NULL THEN true
            WHEN parsed IS NOT NULL AND event_waarde IS NOT NULL
              THEN abs(parsed - event_waarde) <= 0.005 * greatest(abs(parsed), abs(event_waarde))
            ELSE false END AS agrees
FROM (SELECT row_seq, event_waarde, {_PARSED} AS parsed FROM measurements)"""

# Resolved rows with whether they are delivered as a real result.
_VALID_CTE = MAPPED_CTE + f""",
judged AS (
  SELECT *, coalesce(result IS NOT NULL AND quality <> 99 AND result <> -999 AND raw_value <> -999,
                     false)
            AND coalesce({st('parameter_id')} NOT IN (
                  SELECT {st('parameter_id')} FROM parameter_map
                  WHERE reported = 'SNV' AND parameter_id IS NOT NULL), true) AS valid
  FROM harmonized
)"""

CENSORED_RESULT_SHARE_SQL = f"""WITH {_VALID_CTE}
SELECT station, parameter_id, count(*) AS n_results,
       count(*) FILTER (WHERE lq = '<') AS n_censored,
       count(*) FILTER (WHERE lq = '<') / count(*) AS share_censored
FROM judged WHERE valid GROUP BY station, parameter_id"""

EXTRACT_YEAR_SPREAD_SQL = """
SELECT extract_name, extract_year, sample_year, count(*) AS n_rows,
       min(eventdatum) AS first_date, max(eventdatum) AS last_date,
       sample_year < extract_year AS late
FROM (SELECT extract_name, eventdatum, year(eventdatum) AS sample_year,
             TRY_CAST(regexp_extract(extract_name, '([0-9]{4})', 1) AS INTEGER) AS extract_year
      FROM measurements)
GROUP BY extract_name, extract_year, sample_year"""

STATION_MONTH_GAPS_SQL = f"""WITH {_VALID_CTE}
SELECT station, parameter_id, fraction, unit_id, count(*) FILTER (WHERE valid) AS n_rows,
       count(DISTINCT month(sample_date)) FILTER (WHERE valid) AS n_months,
       list_filter(range(1, 13), lambda m: NOT list_contains(
         coalesce(list(DISTINCT month(sample_date)) FILTER (WHERE valid), []), m))
         AS missing_months
FROM judged
WHERE sample_date >= DATE '2024-01-01' AND sample_date < DATE '2025-01-01'
GROUP BY station, parameter_id, fraction, unit_id"""
