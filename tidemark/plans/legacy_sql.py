"""Reference SQL (DuckDB) for the legacy daily-means queries; see ``sqltext``."""

from tidemark.plans.sqltext import MAPPED_CTE, st

_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TEXT = f"regexp_replace(replace({st('waarde')}, ',', '.'), '^[<>]', '')"
_VALUE = f"(CASE WHEN regexp_matches({_TEXT}, '{_NUM}') THEN TRY_CAST({_TEXT} AS DOUBLE) END)"
_TIME = "replace(tijd, '''', '')"
_STAMP = (f"(datum || CASE WHEN length({_TIME}) >= 4 THEN {_TIME} "
          f"ELSE lpad({_TIME}, 4, '0') END)")
_TS = (f"(CASE WHEN regexp_full_match({_STAMP}, '[0-9]{{12}}') "
       f"THEN CAST(try_strptime({_STAMP}, '%Y%m%d%H%M') AS TIMESTAMP) END)")

_PARSED = f"""
parsed AS (
  SELECT *, {_TS} AS ts, {_VALUE} AS value FROM legacy_measurements
)"""

LEGACY_KNOWN_LOCATIONS_SQL = """
SELECT legacy_row, locoms, paroms, kwc FROM legacy_measurements
WHERE locoms IN (SELECT legacy_location FROM station_map WHERE legacy_location IS NOT NULL)
  AND kwc <= 50"""

LEGACY_DESCRIPTION_MAPPING_SQL = """
SELECT l.legacy_row, l.paroms, c.parameter_id, c.fraction, c.unit_id
FROM legacy_measurements l JOIN legacy_crosswalk c ON l.paroms = c.paroms"""

LEGACY_PARSED_READINGS_SQL = f"""WITH {_PARSED.lstrip()}
SELECT legacy_row, ts, value,
       CASE WHEN waarde LIKE '%<%' THEN '<' WHEN waarde LIKE '%>%' THEN '>'
            WHEN value IS NOT NULL THEN '=' END AS lq,
       value = -999 AS sentinel
FROM parsed"""

LEGACY_DAILY_MEANS_SQL = f"""WITH {_PARSED.lstrip()},
kept AS (
  SELECT * FROM parsed
  WHERE locoms IN (SELECT legacy_location FROM station_map WHERE legacy_location IS NOT NULL)
    AND kwc <= 50 AND paroms IN (SELECT paroms FROM legacy_crosswalk)
    AND ts IS NOT NULL AND paroms IS NOT NULL
),
ids AS (SELECT paroms, min(parameter_id) AS parameter_id FROM legacy_crosswalk GROUP BY 1)
SELECT k.locoms, k.paroms, CAST(k.ts AS DATE) AS day, ids.parameter_id,
       count(k.value) AS n_values, avg(k.value) AS value_daily_mean
FROM kept k LEFT JOIN ids ON k.paroms = ids.paroms
GROUP BY k.locoms, k.paroms, CAST(k.ts AS DATE), ids.parameter_id"""

LEGACY_EXPORT_RECONCILIATION_SQL = f"""WITH {_PARSED.lstrip()},
{MAPPED_CTE.lstrip()},
ids AS (SELECT paroms, min(parameter_id) AS parameter_id FROM legacy_crosswalk GROUP BY 1),
means AS (
  SELECT locoms, paroms, CAST(ts AS DATE) AS day, avg(nullif(value, -999)) AS mean
  FROM parsed
  WHERE kwc <= 50 AND ts IS NOT NULL GROUP BY ALL),
old AS (
  SELECT station, parameter_id, day, avg(mean) AS mean
  FROM means JOIN ids USING (paroms)
  JOIN (SELECT DISTINCT station_id AS station, legacy_location AS locoms FROM station_map) USING (locoms)
  WHERE station IS NOT NULL GROUP BY ALL HAVING avg(mean) IS NOT NULL),
current AS (
  SELECT station, parameter_id, sample_date AS day,
         avg(CASE WHEN raw_value <> -999 THEN result END) AS mean
  FROM harmonized WHERE station IS NOT NULL
  GROUP BY ALL HAVING avg(CASE WHEN raw_value <> -999 THEN result END) IS NOT NULL)
SELECT station, parameter_id, count(o.mean) AS old_days, count(c.mean) AS current_days,
       count(*) FILTER (o.mean IS NOT NULL AND c.mean IS NOT NULL) AS common_days,
       avg(o.mean) FILTER (c.mean IS NOT NULL) AS old_mean,
       avg(c.mean) FILTER (o.mean IS NOT NULL) AS current_mean,
       CASE WHEN avg(o.mean) FILTER (c.mean IS NOT NULL) <> 0
            THEN avg(c.mean) FILTER (o.mean IS NOT NULL) / avg(o.mean) FILTER (c.mean IS NOT NULL)
       END AS ratio
FROM old o FULL JOIN current c USING (station, parameter_id, day)
GROUP BY station, parameter_id"""
