"""Building blocks for the reference SQL (DuckDB dialect) of the queries.

Each query module has a sibling ``*_sql`` module whose constants state, in
plain SQL over the input tables (registered as views under their names),
what the query returns.  Tests run both and compare the results.
"""

# White space that ``str.strip`` removes: RE2's \s plus vertical tab, the
# ASCII separators U+001C..U+001F and the Unicode spaces.
_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def st(x: str) -> str:
    """SQL expression: ``x`` as text with leading and trailing white space removed."""
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def out_text(x: str) -> str:
    """SQL expression: delivery text of ``x`` (stripped; null and nan/none/<na> as '')."""
    s = st(x)
    return (f"(CASE WHEN {x} IS NULL OR lower({s}) IN ('nan', 'none', '<na>') "
            f"THEN '' ELSE {s} END)")


def fmt4(x: str) -> str:
    return f"printf('%.4f', {x})"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


KEY = ("parameter_code", "grootheid_code", "hoedanigheid_code", "eenheid_code")

# First mapping row per stripped 4-part key, among rows that join to facts.
LOOKUP_CTE = f"""
lk_all AS (
  SELECT {', '.join(f'{st(k)} AS k_{k}' for k in KEY)}, map_row, parameter_id, unit_id,
         conversion
  FROM parameter_map WHERE coalesce(reported, '') NOT IN ('N', 'SK', 'AM')
),
lk AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(f'k_{k}' for k in KEY)}
                                 ORDER BY map_row) AS rn
    FROM lk_all) WHERE rn = 1
)"""

_KEY_MATCH = " AND ".join(f"{st('m.' + k)} IS NOT DISTINCT FROM lk.k_{k}" for k in KEY)

# Measurements after the three lookups of the yearly job, in typed names.
MAPPED_CTE = LOOKUP_CTE + f""",
m1 AS (
  SELECT m.*, lk.parameter_id, lk.unit_id, lk.conversion
  FROM measurements m JOIN lk ON {_KEY_MATCH}
  WHERE lk.parameter_id IS NOT NULL
),
m2 AS (
  SELECT m1.*, s.station_id AS station FROM m1
  LEFT JOIN station_map s ON m1.locatie_code IS NOT DISTINCT FROM s.locatie_code
),
m3 AS (
  SELECT m2.*, f.fraction FROM m2
  LEFT JOIN fraction_map f ON {st('m2.hoedanigheid_code')} = f.hoedanigheid_code
),
mapped AS (
  SELECT row_seq, station, eventdatum AS sample_date, fraction, parameter_id, unit_id,
         {nan_null('conversion')} AS conversion, event_aquocode AS quality,
         {nan_null('event_waarde')} AS raw_value,
         {nan_null('event_waarde')} * {nan_null('conversion')} AS result,
         CASE WHEN event_waarde_limietsymbool IS NULL AND {nan_null('event_waarde')} IS NOT NULL
              THEN '=' ELSE event_waarde_limietsymbool END AS lq,
         {st('eenheid_code')} AS source_unit,
         waardebewerkings_methode_code AS method,
         {st('grootheid_code')} AS quantity
  FROM m3
),
accepted AS (
  SELECT * FROM mapped
  WHERE method IS DISTINCT FROM 'BER' AND quality IN (0, 3, 90, 99)
),
harmonized AS (
  SELECT row_seq, station, sample_date, fraction, parameter_id, unit_id, conversion, quality,
         raw_value, result, lq, source_unit
  FROM (SELECT *, row_number() OVER (
          PARTITION BY station, sample_date, fraction, parameter_id, source_unit
          ORDER BY quality, row_seq) AS rk FROM accepted)
  WHERE rk = 1
)"""

# Standard compound rules: target, source, fraction of the source.
RULES_CTE = """
rules AS (
  SELECT * FROM (VALUES
    ('1774', '1283', 'EB', false), ('1774', '1629', 'EB', false), ('1774', '1630', 'EB', false),
    ('5534', '1103', 'EB', false), ('5534', '1181', 'EB', false), ('5534', '1173', 'EB', false),
    ('5534', '1207', 'EB', false),
    ('6561', '6561a', 'EB', true), ('6561', '6561b', 'EB', true)
  ) AS r(target, source, rfraction, remove_sources)
),
rule_size AS (
  SELECT target, count(*) AS n_expected, list_sort(list(source)) AS sources
  FROM rules GROUP BY target
)"""


def single(x: str) -> str:
    """The only distinct non-blank value of ``x`` in a group, else ''."""
    v = f"CASE WHEN {st(x)} <> '' THEN {x} END"
    return f"(CASE WHEN min({v}) = max({v}) THEN min({v}) ELSE '' END)"


# Compound groups over the harmonized rows: one row per rule, station, day.
GROUPS_CTE = RULES_CTE + f""",
src AS (
  SELECT h.*, r.target, r.remove_sources FROM harmonized h
  JOIN rules r ON h.parameter_id = r.source AND h.fraction = r.rfraction
),
groups AS (
  SELECT target, station, sample_date,
         list_sort(list(DISTINCT parameter_id)) AS available,
         count(*) AS n_rows,
         sum(result) AS result, sum(raw_value) AS raw_sum, max(quality) AS quality,
         CASE WHEN bool_or(lq = '<') THEN '<' WHEN bool_or(lq = '=') THEN '='
              ELSE arg_min(lq, CASE WHEN lq IS NOT NULL THEN row_seq END) END AS lq,
         {single('fraction')} AS fraction, {single('unit_id')} AS unit_id,
         {single('source_unit')} AS source_unit,
         list_sort(list(DISTINCT lq) FILTER (WHERE lq IS NOT NULL)) AS lq_list,
         list_sort(list(DISTINCT quality) FILTER (WHERE quality IS NOT NULL)) AS quality_list,
         list_sort(list(DISTINCT source_unit) FILTER (WHERE {st('source_unit')} <> ''))
           AS unit_list,
         bool_or(remove_sources) AS remove_sources,
         count(*) FILTER (WHERE raw_value = -999) AS n_sentinels
  FROM src GROUP BY target, station, sample_date
),
cgroups AS (
  SELECT g.*, rs.n_expected, rs.sources,
         len(g.available) = rs.n_expected AS complete
  FROM groups g JOIN rule_size rs USING (target)
)"""

# Harmonized rows plus compound rows, consumed sources of rule 6561 removed.
AFTER_COMPOUNDS_CTE = GROUPS_CTE + """,
consumed AS (
  SELECT r.source, r.rfraction, g.station, g.sample_date
  FROM cgroups g JOIN rules r ON g.target = r.target
  WHERE g.complete AND g.remove_sources
),
after_compounds AS (
  SELECT station, sample_date, fraction, parameter_id, unit_id, quality, lq, result,
         false AS derived, CAST(coalesce(raw_value = -999, false) AS BIGINT) AS n_sentinels
  FROM harmonized h
  WHERE NOT EXISTS (
    SELECT 1 FROM consumed c WHERE h.parameter_id = c.source AND h.fraction = c.rfraction
      AND h.station IS NOT DISTINCT FROM c.station
      AND h.sample_date IS NOT DISTINCT FROM c.sample_date)
  UNION ALL
  SELECT station, sample_date, fraction, target, unit_id, quality, lq, result, true,
         n_sentinels
  FROM cgroups WHERE complete
)"""

# Forced not-valid ids and the measured delivery rows.
DELIVERY_CTE = AFTER_COMPOUNDS_CTE + f""",
snv AS (
  SELECT DISTINCT {st('parameter_id')} AS pid FROM parameter_map
  WHERE reported = 'SNV' AND parameter_id IS NOT NULL AND {st('parameter_id')} <> ''
),
measured_delivery AS (
  SELECT {out_text('station')} AS station,
         coalesce(strftime(sample_date, '%d/%m/%Y'), '') AS sample_date,
         {out_text('fraction')} AS fraction,
         {out_text('parameter_id')} AS parameter_id,
         {out_text('lq')} AS lq,
         CASE WHEN quality = 99 OR {st('parameter_id')} IN (SELECT pid FROM snv) THEN 'NV'
              WHEN result = -999 THEN 'NV'
              WHEN result IS NULL THEN ''
              ELSE {fmt4('result')} END AS result,
         {out_text('unit_id')} AS unit_id
  FROM after_compounds
)"""
