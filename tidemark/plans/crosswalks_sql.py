"""Reference SQL (DuckDB) for the crosswalk queries; see ``sqltext``."""

from tidemark.plans.sqltext import DELIVERY_CTE, KEY, MAPPED_CTE, fmt4, nan_null, out_text, st


def _usable(x: str) -> str:
    return f"(CASE WHEN {st(x)} NOT IN ('', '-', 'NVT') THEN {st(x)} END)"


_PAIRS = f"""
reg AS (
  SELECT code AS registry_code, omschrijving AS registry_name, {st('cas_number')} AS cas
  FROM registry WHERE status = 'Geldig' AND {_usable('cas_number')} IS NOT NULL
),
pairs AS (
  SELECT t.parameter_id, t.target_name, {_usable('t.cas_number')} AS cas_number,
         r.registry_code, r.registry_name, t.fraction, t.unit_id
  FROM target_catalogue t JOIN reg r ON {_usable('t.cas_number')} = r.cas
)"""

_GAPS = _PAIRS + f""",
no_match AS (
  SELECT parameter_id, target_name, cas_number, fraction, unit_id,
         CASE WHEN {_usable('cas_number')} IS NULL THEN 'unusable_cas'
              ELSE 'no_registry_match' END AS reason
  FROM target_catalogue t
  WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.cas = {_usable('t.cas_number')})
),
never_observed AS (
  SELECT parameter_id, target_name, cas_number, registry_code, registry_name FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM measurements m
                    WHERE {st('m.parameter_code')} = p.registry_code)
)"""

VALID_REGISTRY_ENTRIES_SQL = f"""
SELECT code, omschrijving, {st('cas_number')} AS cas_number,
       {_usable('cas_number')} IS NOT NULL AS usable
FROM registry WHERE status = 'Geldig'"""

TARGETS_WITHOUT_REGISTRY_MATCH_SQL = f"WITH {_GAPS.lstrip()} SELECT * FROM no_match"

REGISTRY_MATCHES_NEVER_OBSERVED_SQL = f"WITH {_GAPS.lstrip()} SELECT * FROM never_observed"

MERGED_CROSSWALK_GAPS_SQL = f"""WITH {_GAPS.lstrip()}
SELECT coalesce(l.parameter_id, r.parameter_id) AS parameter_id,
       coalesce(l.target_name, r.target_name) AS target_name,
       coalesce(l.cas_number, r.cas_number) AS cas_number,
       l.reason, r.registry_code, l.in_left IS NOT NULL AS in_left,
       r.in_right IS NOT NULL AS in_right
FROM (SELECT *, true AS in_left FROM no_match) l
FULL OUTER JOIN (SELECT *, true AS in_right FROM never_observed) r
  ON l.parameter_id = r.parameter_id"""

CROSSWALK_BOOTSTRAP_SQL = f"""WITH {_PAIRS.lstrip()},
observed AS (
  SELECT DISTINCT {st('grootheid_code')} AS grootheid_code,
         {st('parameter_code')} AS parameter_code,
         {st('hoedanigheid_code')} AS hoedanigheid_code, {st('eenheid_code')} AS eenheid_code
  FROM measurements WHERE parameter_code IS NOT NULL
),
shared AS (
  SELECT cas, count(DISTINCT registry_code) AS n FROM reg GROUP BY cas
),
shared_t AS (
  SELECT {_usable('cas_number')} AS cas, count(DISTINCT parameter_id) AS n
  FROM target_catalogue WHERE {_usable('cas_number')} IS NOT NULL GROUP BY 1
)
SELECT p.parameter_id, p.target_name, p.cas_number, p.registry_code, p.registry_name,
       p.fraction, p.unit_id, o.grootheid_code, o.hoedanigheid_code, o.eenheid_code,
       coalesce(s.n, 0) > 1 OR coalesce(st2.n, 0) > 1 AS shared_cas
FROM pairs p JOIN observed o ON p.registry_code = o.parameter_code
LEFT JOIN shared s ON s.cas = p.cas_number
LEFT JOIN shared_t st2 ON st2.cas = p.cas_number"""

CATALOGUE_WITH_REQUESTED_UNITS_SQL = f"""
WITH req AS (
  SELECT DISTINCT {st('fraction')} AS req_fraction, {st('parameter_id')} AS rid,
         {st('unit_id')} AS req_unit
  FROM target_catalogue WHERE fraction IS NOT NULL
)
SELECT coalesce(t.parameter_id, req.rid) AS parameter_id, t.target_name, t.cas_number,
       req.req_fraction, req.req_unit
FROM target_catalogue t FULL OUTER JOIN req ON {st('t.parameter_id')} = req.rid"""

QUALIFIER_WORKSHEET_SQL = f"""
WITH seen AS (
  SELECT {st('hoedanigheid_code')} AS hoedanigheid_code, count(*) AS n_rows
  FROM measurements GROUP BY 1
),
fm AS (SELECT hoedanigheid_code AS code, min(fraction) AS fraction FROM fraction_map GROUP BY 1)
SELECT s.hoedanigheid_code, s.n_rows, fm.fraction, fm.code IS NOT NULL AS mapped
FROM seen s LEFT JOIN fm ON s.hoedanigheid_code = fm.code"""

LOCATION_WORKSHEET_SQL = f"""
WITH stations AS (
  SELECT DISTINCT station_id, locatie_code AS m_code FROM station_map
  WHERE starts_with(station_id, 'NL')
),
observed AS (
  SELECT DISTINCT {st('locatie_code')} AS o_code, locatienaam FROM measurements
)
SELECT s.station_id, coalesce(o.o_code, s.m_code) AS locatie_code, o.locatienaam,
       s.station_id IS NOT NULL AS in_mapping, o.o_code IS NOT NULL AS observed
FROM stations s FULL OUTER JOIN observed o ON s.m_code = o.o_code"""

LOCATION_NAME_MATCHING_SQL = f"""
WITH names AS (
  SELECT DISTINCT legacy_location, station_id,
         regexp_replace(lower(legacy_location), '[^a-z0-9]', '', 'g') AS n
  FROM station_map WHERE legacy_location IS NOT NULL
),
codes AS (
  SELECT DISTINCT {st('locatie_code')} AS locatie_code FROM measurements
),
codes_n AS (
  SELECT locatie_code, regexp_replace(lower(locatie_code), '[^a-z0-9]', '', 'g') AS c FROM codes
),
pairs AS (
  SELECT c.locatie_code, n.station_id, n.legacy_location FROM codes_n c JOIN names n
    ON length(c.c) > 0 AND length(n.n) > 0 AND (contains(c.c, n.n) OR contains(n.n, c.c))
)
SELECT p.*, k.n_candidates, k.n_candidates > 1 AS ambiguous
FROM pairs p JOIN (SELECT locatie_code, count(DISTINCT station_id) AS n_candidates
                   FROM pairs GROUP BY 1) k
  ON p.locatie_code IS NOT DISTINCT FROM k.locatie_code"""

UNIT_FACTOR_PROPOSALS_SQL = f"""
WITH units AS (
  SELECT code, lower(dimensie) AS dim, omrekenfactor AS f FROM code_lists
  WHERE list_name = 'eenheid'
),
pairs AS (
  SELECT {st('eenheid_code')} AS eenheid_code, unit_id,
         arg_min({{'v': conversion}}, map_row).v AS mapped_conversion
  FROM parameter_map WHERE eenheid_code IS NOT NULL AND unit_id IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT p.*, s.code AS s_code, s.dim AS s_dim, s.f AS s_f, t.code AS t_code, t.dim AS t_dim,
         t.f AS t_f
  FROM pairs p
  LEFT JOIN units s ON replace(p.eenheid_code, 'Âµ', 'u') = s.code
  LEFT JOIN units t ON lower(replace(p.unit_id, 'µ', 'u')) = lower(t.code)
),
r AS (
  SELECT *, CASE WHEN s_code IS NULL OR t_code IS NULL THEN 'unknown_unit'
                 WHEN s_f IS NULL OR t_f IS NULL OR s_f = 0 OR t_f = 0 THEN 'no_factor'
                 WHEN s_dim IS DISTINCT FROM t_dim THEN 'dimension_mismatch' END AS reason
  FROM j
)
SELECT eenheid_code, unit_id, CASE WHEN reason IS NULL THEN s_f / t_f END AS factor, reason,
       mapped_conversion
FROM r"""

UNIT_CONVERSION_AUDIT_SQL = f"""
WITH units AS (
  SELECT code, lower(dimensie) AS dim, omrekenfactor AS f FROM code_lists
  WHERE list_name = 'eenheid'
),
j AS (
  SELECT p.map_row, p.parameter_id, {st('p.eenheid_code')} AS eenheid_code, p.unit_id,
         p.reported, p.conversion, s.f AS s_f, t.f AS t_f
  FROM parameter_map p
  JOIN units s ON replace({st('p.eenheid_code')}, 'Âµ', 'u') = s.code
  JOIN units t ON lower(replace(p.unit_id, 'µ', 'u')) = lower(t.code)
  WHERE p.eenheid_code IS NOT NULL AND p.unit_id IS NOT NULL
    AND s.f IS NOT NULL AND t.f IS NOT NULL AND s.f <> 0 AND t.f <> 0
    AND s.dim IS NOT DISTINCT FROM t.dim
),
r AS (
  SELECT *, s_f / t_f AS implied_factor, conversion / (s_f / t_f) AS ratio FROM j
)
SELECT map_row, parameter_id, eenheid_code, unit_id, reported, conversion, implied_factor, ratio,
       CASE WHEN conversion IS NULL THEN 'missing' ELSE 'mismatch' END AS status
FROM r
WHERE conversion IS NULL OR abs(ratio - 1) > 1e-9"""

FRACTION_CLASSIFICATION_SQL = """
SELECT hoedanigheid_code,
       CASE WHEN contains(hoedanigheid_code, 'nf') THEN 'dissolved'
            WHEN contains(hoedanigheid_code, 'pg') THEN 'particulate'
            ELSE 'total' END AS class,
       NOT coalesce(contains(hoedanigheid_code, 'pg') AND NOT contains(hoedanigheid_code, 'nf'),
                    false) AS reported
FROM (SELECT DISTINCT hoedanigheid_code FROM measurements)"""

MAPPING_FROM_DELIVERIES_SQL = f"""WITH {MAPPED_CTE}, {DELIVERY_CTE.lstrip()},
results AS (
  SELECT station, sample_date, result, fraction, parameter_id, unit_id, count(*) AS n
  FROM measured_delivery
  WHERE station <> '' AND sample_date <> '' AND TRY_CAST(result AS DOUBLE) <> 0 GROUP BY ALL),
sources AS (
  SELECT DISTINCT {out_text('s.station_id')} AS station,
         strftime(m.eventdatum, '%d/%m/%Y') AS sample_date,
         {', '.join(f"{st('m.' + k)} AS {k}" for k in KEY)}, factor,
         {fmt4(nan_null('event_waarde') + ' * factor')} AS result
  FROM measurements AS m
  JOIN station_map AS s ON m.locatie_code IS NOT DISTINCT FROM s.locatie_code
  CROSS JOIN (SELECT unnest([0.001, 0.01, 0.1, 1, 10, 100, 1000]::DOUBLE[]) AS factor)
  WHERE event_waarde IS NOT NULL),
totals AS (
  SELECT fraction, parameter_id, unit_id, CAST(sum(n) AS BIGINT) AS n_results
  FROM results GROUP BY ALL)
SELECT fraction, parameter_id, unit_id, {', '.join(KEY)}, factor, n_results,
       CAST(sum(n) AS BIGINT) AS n_explained
FROM results JOIN sources USING (station, sample_date, result)
JOIN totals USING (fraction, parameter_id, unit_id)
GROUP BY ALL HAVING 2 * sum(n) >= n_results"""
