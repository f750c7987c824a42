"""Expected results of the queries as DuckDB SQL over the landed tables.

Each entry of ``ORACLES`` states, independently of the Spark code, what one
query returns; tests run it with DuckDB over the same Parquet tables
(registered as views under their table names) and compare.  Shared stages are
common table expressions built up in order: validated sources, the raw panel,
the filled panel and the score index.
"""

from __future__ import annotations

# Panel measure columns, in panel order.
MEASURES = (
    "life_expectancy", "infant_mortality", "healthcare_spend_per_capita", "hospital_beds_per_1000",
    "gdp_per_capita_ppp", "unemployment_rate", "gni_per_capita_ppp", "education_spend_pct_gdp",
    "co2_emissions_per_capita", "electricity_access_pct", "internet_users_pct", "urban_population_pct",
    "homicide_rate_per_100k", "uhc_service_coverage_index", "financial_hardship_pct",
    "tb_incidence_per_100k", "hdi_score", "epi_score", "air_quality_score", "ecosystem_vitality_score",
    "water_sanitation_score",
)
# Measures floored at zero (their names mark rates, shares, scores or spending).
CLIPPED = tuple(m for m in MEASURES if m != "co2_emissions_per_capita")
# Pillars of the index: (name, weight, positive indicators, negative indicators).
PILLARS = (
    ("health", 0.30, ("life_expectancy", "healthcare_spend_per_capita", "hospital_beds_per_1000",
                      "uhc_service_coverage_index"), ("infant_mortality",)),
    ("economy", 0.25, ("gdp_per_capita_ppp", "gni_per_capita_ppp"), ("unemployment_rate",)),
    ("education", 0.15, ("education_spend_pct_gdp",), ()),
    ("environment", 0.20, ("epi_score", "air_quality_score", "ecosystem_vitality_score",
                           "water_sanitation_score"), ("co2_emissions_per_capita",)),
    ("safety_infra", 0.10, ("electricity_access_pct", "internet_users_pct"), ("homicide_rate_per_100k",)),
)
INDEX_COLUMNS = tuple(sorted({c for _, _, pos, neg in PILLARS for c in pos + neg}))
PILLAR_COLUMNS = tuple(f"pillar_{p[0]}" for p in PILLARS)

ORACLES: dict[str, str] = {}

NUMBER = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"
ENTITY_CODE = "[A-Z]{3}(-[0-9]{8})?"


def _round(expr: str, digits: int) -> str:
    """Half-even rounding of the exact binary value of a double (not of a rescaled copy)."""
    return f"round_even(CAST({expr} AS DECIMAL(38, 20)), {digits})::DOUBLE"


def _num(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({text}), '{NUMBER}') "
            f"AND isfinite(TRY_CAST(trim({text}) AS DOUBLE)) THEN TRY_CAST(trim({text}) AS DOUBLE) END")


def _resolved(code: str, country: str) -> str:
    return (f"CASE WHEN regexp_full_match(upper(trim({code})), '{ENTITY_CODE}') "
            f"THEN upper(trim({code})) ELSE a.code END")


SOURCES = f"""
entities AS (
  SELECT trim(id) AS entity, coalesce(name, trim(id)) AS name, region_id
  FROM entity_registry WHERE trim(id) <> '' AND (region_id IS NULL OR region_id <> 'NA')),
paged AS (
  SELECT DISTINCT ON (r.record_id) r.record_id, trim(r.countryiso3code) AS entity,
         c.column_name AS indicator, TRY_CAST(r.date AS INTEGER) AS year, r.value, r.fetched_at
  FROM indicator_records r
  JOIN (SELECT DISTINCT indicator_code, column_name FROM indicator_catalog WHERE source = 'paged') c
    ON r.indicator_code = c.indicator_code
  WHERE trim(r.countryiso3code) IN (SELECT entity FROM entities)
    AND regexp_full_match(r.date, '[0-9]+') AND TRY_CAST(r.date AS INTEGER) BETWEEN 2000 AND 2024
    AND r.value IS NOT NULL AND NOT isnan(r.value)),
odata AS (
  SELECT g.fact_id, g.spatial_dim AS entity, c.column_name AS indicator, g.time_dim AS year,
         g.dim1, g.numeric_value AS value, g.date_modified
  FROM gho_facts g
  JOIN (SELECT DISTINCT indicator_code, column_name FROM indicator_catalog WHERE source = 'odata') c
    ON g.indicator_code = c.indicator_code
  WHERE g.spatial_dim_type = 'COUNTRY' AND g.spatial_dim IN (SELECT entity FROM entities)
    AND g.time_dim BETWEEN 2000 AND 2024
    AND g.numeric_value IS NOT NULL AND NOT isnan(g.numeric_value)),
v_body AS (
  SELECT c.* FROM workbook_cells c
  JOIN (SELECT file, min(sheet) AS sheet FROM workbook_cells
        WHERE starts_with(file, 'dev_annex_') AND contains(upper(sheet), 'HDI') GROUP BY file) s
    ON c.file = s.file AND c.sheet = s.sheet),
v_hdr AS (
  SELECT file, coalesce(min(row) FILTER (WHERE contains(lower(text), 'country')), 4) AS header_row
  FROM v_body GROUP BY file),
v_roles AS (
  SELECT b.file, h.header_row,
    min(b.col) FILTER (WHERE contains(lower(trim(b.text)), 'country')) AS country_col,
    min(b.col) FILTER (WHERE upper(trim(b.text)) IN ('ISO3', 'ISO', 'CODE', 'ISO CODE', 'COUNTRY CODE')) AS code_col,
    max(TRY_CAST(trim(b.text) AS INTEGER)) FILTER (WHERE regexp_full_match(trim(b.text), '[0-9]+')
        AND TRY_CAST(trim(b.text) AS INTEGER) BETWEEN 2000 AND 2030) AS vyear,
    min(b.col) FILTER (WHERE contains(lower(trim(b.text)), 'hdi')) AS hdi_col
  FROM v_body b JOIN v_hdr h ON b.file = h.file AND b.row = h.header_row
  GROUP BY b.file, h.header_row),
v_cols AS (
  SELECT r.*, coalesce((SELECT min(b.col) FROM v_body b WHERE b.file = r.file AND b.row = r.header_row
                          AND regexp_full_match(trim(b.text), '[0-9]+')
                          AND TRY_CAST(trim(b.text) AS INTEGER) = r.vyear), r.hdi_col) AS value_col,
         coalesce(r.vyear, 2022) AS year
  FROM v_roles r),
v_rows AS (
  SELECT b.file, b.row, any_value(v.year) AS year,
    max(b.text) FILTER (WHERE b.col = v.code_col) AS code_text,
    max(b.text) FILTER (WHERE b.col = v.country_col) AS country_text,
    max(b.text) FILTER (WHERE b.col = v.value_col) AS value_text
  FROM v_body b JOIN v_cols v ON b.file = v.file AND b.row > v.header_row
  GROUP BY b.file, b.row),
vintage AS (
  SELECT entity, year::INTEGER AS year, hdi_score, file FROM (
    SELECT {_resolved('code_text', 'country_text')} AS entity, year, {_num('value_text')} AS hdi_score, file, row
    FROM v_rows LEFT JOIN entity_aliases a ON a.alias = trim(v_rows.country_text))
  WHERE entity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity, year ORDER BY file, row) = 1),
s_body AS (
  SELECT c.* FROM workbook_cells c
  JOIN (SELECT file, min(sheet) AS sheet FROM workbook_cells
        WHERE starts_with(file, 'env_snapshot_') GROUP BY file) s
    ON c.file = s.file AND c.sheet = s.sheet),
s_roles AS (
  SELECT file,
    min(col) FILTER (WHERE upper(trim(text)) IN ('ISO', 'ISO3', 'CODE', 'ISO CODE', 'ISOCODE')) AS code_col,
    min(col) FILTER (WHERE contains(lower(trim(text)), 'country')) AS country_col,
    min(col) FILTER (WHERE contains(lower(trim(text)), 'epi') AND contains(lower(trim(text)), 'score')) AS epi_col,
    min(col) FILTER (WHERE contains(lower(trim(text)), 'air')) AS air_col,
    min(col) FILTER (WHERE contains(lower(trim(text)), 'ecosystem')) AS eco_col,
    min(col) FILTER (WHERE contains(lower(trim(text)), 'water')) AS water_col
  FROM s_body WHERE row = 0 GROUP BY file),
s_rows AS (
  SELECT b.file, b.row,
    max(b.text) FILTER (WHERE b.col = r.code_col) AS code_text,
    max(b.text) FILTER (WHERE b.col = r.country_col) AS country_text,
    max(b.text) FILTER (WHERE b.col = r.epi_col) AS epi_text,
    max(b.text) FILTER (WHERE b.col = r.air_col) AS air_text,
    max(b.text) FILTER (WHERE b.col = r.eco_col) AS eco_text,
    max(b.text) FILTER (WHERE b.col = r.water_col) AS water_text
  FROM s_body b JOIN s_roles r ON b.file = r.file AND b.row > 0
  GROUP BY b.file, b.row),
snapshot AS (
  SELECT entity, 2024 AS year, epi_score, air_quality_score, ecosystem_vitality_score, water_sanitation_score,
         file
  FROM (
    SELECT {_resolved('code_text', 'country_text')} AS entity,
           {_num('epi_text')} AS epi_score, {_num('air_text')} AS air_quality_score,
           {_num('eco_text')} AS ecosystem_vitality_score, {_num('water_text')} AS water_sanitation_score,
           file, row
    FROM s_rows LEFT JOIN entity_aliases a ON a.alias = trim(s_rows.country_text))
  WHERE entity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity ORDER BY file, row) = 1)"""

_SNAP_COLS = ("epi_score", "air_quality_score", "ecosystem_vitality_score", "water_sanitation_score")

PANEL = SOURCES + """,
obs AS (
  SELECT entity, year, indicator, value FROM paged
  UNION ALL SELECT entity, year, indicator, value FROM odata
  UNION ALL SELECT entity, year, 'hdi_score', hdi_score FROM vintage WHERE hdi_score IS NOT NULL
""" + "".join(f"  UNION ALL SELECT entity, year, '{c}', {c} FROM snapshot WHERE {c} IS NOT NULL\n"
              for c in _SNAP_COLS) + """),
grid AS (
  SELECT e.entity, y.year::INTEGER AS year
  FROM (SELECT DISTINCT entity FROM paged) e CROSS JOIN (SELECT unnest(range(2000, 2025)) AS year) y),
panel_raw AS (
  SELECT g.entity, g.year, """ + ",\n    ".join(
    f"avg(o.value) FILTER (WHERE o.indicator = '{m}') AS {m}" for m in MEASURES) + """
  FROM grid g LEFT JOIN obs o ON o.entity = g.entity AND o.year = g.year
  GROUP BY g.entity, g.year),
panel_filled AS (
  SELECT entity, year, """ + ",\n    ".join(
    (f"CASE WHEN f_{m} < 0 THEN 0.0 ELSE f_{m} END AS {m}" if m in CLIPPED else f"f_{m} AS {m}")
    for m in MEASURES) + """
  FROM (
    SELECT entity, year, """ + ",\n      ".join(
    f"coalesce(last_value({m} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY year "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({m} IGNORE NULLS) OVER "
    f"(PARTITION BY entity ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS f_{m}"
    for m in MEASURES) + """
    FROM panel_raw))"""


def _pillar_expr(pos, neg) -> str:
    exprs = [f"n.{c}" for c in pos] + [f"(100.0 - n.{c})" for c in neg]
    if not exprs:
        return "50.0"
    total = " + ".join(f"coalesce({e}, 0.0)" for e in exprs)
    count = " + ".join(f"({e} IS NOT NULL)::INTEGER" for e in exprs)
    return f"CASE WHEN {count} > 0 THEN ({total}) / ({count}) ELSE 50.0 END"


SCORES = PANEL + """,
bounds AS (SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in INDEX_COLUMNS) + """
  FROM panel_filled),
norm AS (
  SELECT p.entity, p.year, """ + ",\n    ".join(
    f"CASE WHEN p.{c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 50.0 "
    f"ELSE (p.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) * 100.0 END AS {c}" for c in INDEX_COLUMNS) + """
  FROM panel_filled p CROSS JOIN bounds b),
pillars AS (
  SELECT n.entity, n.year, """ + ",\n    ".join(
    f"{_pillar_expr(pos, neg)} AS pillar_{name}" for name, _, pos, neg in PILLARS) + """
  FROM norm n),
scores AS (
  SELECT entity, year, """ + " + ".join(f"pillar_{name} * {w}" for name, w, _, _ in PILLARS) + """ AS target_score,
    """ + ", ".join(PILLAR_COLUMNS) + """
  FROM pillars),
latest AS (SELECT * FROM scores WHERE year = (SELECT max(year) FROM scores)),
ranked AS (
  SELECT l.entity, coalesce(e.name, l.entity) AS name, l.target_score AS score,
         row_number() OVER (ORDER BY l.target_score DESC, l.entity) AS rank
  FROM latest l LEFT JOIN entities e ON e.entity = l.entity)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


# Features: measures, lags, growth rates, products and the trend.
ROC = ("air_quality_score", "gdp_per_capita_ppp", "life_expectancy", "internet_users_pct",
       "epi_score", "hdi_score")
INTERACT = (("interact_health_spend_x_life_exp", "healthcare_spend_per_capita", "life_expectancy"),
            ("interact_edu_spend_x_hdi", "education_spend_pct_gdp", "hdi_score"),
            ("interact_co2_x_epi_air", "co2_emissions_per_capita", "air_quality_score"))

FEATURES = SCORES + """,
feat_wide AS (
  SELECT * FROM (
    SELECT entity, year, """ + ",\n      ".join(
    [f"{m}, lag({m}, 1) OVER w AS {m}_lag1, lag({m}, 2) OVER w AS {m}_lag2" for m in MEASURES]
    + [f"coalesce(({m} - lag({m}, 1) OVER w) / nullif(lag({m}, 1) OVER w, 0), 0.0) AS {m}_roc" for m in ROC]
    + [f"{a} * {b} AS {n}" for n, a, b in INTERACT]
    + ["(year - 2000)::DOUBLE AS year_since_2000", "lag(year, 2) OVER w AS prior2"]) + """
    FROM panel_filled WINDOW w AS (PARTITION BY entity ORDER BY year))
  WHERE prior2 IS NOT NULL),
feat_keys AS (SELECT entity, year FROM feat_wide),
trend_in AS (
  SELECT s.entity, s.year, s.target_score AS y FROM scores s
  JOIN feat_keys k ON k.entity = s.entity AND k.year = s.year WHERE s.target_score IS NOT NULL),
fit_rows AS (
  SELECT *, year - mu AS t FROM (
    SELECT *, count(*) OVER e AS n, count(*) FILTER (WHERE year < 2022) OVER e AS n_pre,
           avg(year) OVER e AS mu, max(year) OVER e AS last_year
    FROM trend_in WINDOW e AS (PARTITION BY entity))
  WHERE n >= 4),
moments AS (
  SELECT entity, any_value(n)::DOUBLE AS s0, sum(t) AS s1, sum(t * t) AS s2, sum(t * t * t) AS s3,
         sum(t * t * t * t) AS s4, sum(y) AS t0, sum(t * y) AS t1, sum(t * t * y) AS t2,
         any_value(CASE WHEN n_pre >= 8 THEN 2 ELSE 1 END) AS deg, any_value(mu) AS mu,
         any_value(last_year) AS last_year
  FROM fit_rows GROUP BY entity),
coef AS (
  SELECT entity, mu, last_year, deg,
    CASE WHEN deg = 2 THEN
      (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det2
      ELSE (t0 - ((s0 * t1 - s1 * t0) / det1) * s1) / s0 END AS a,
    CASE WHEN deg = 2 THEN
      (s0 * (t1 * s4 - t2 * s3) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det2
      ELSE (s0 * t1 - s1 * t0) / det1 END AS b,
    CASE WHEN deg = 2 THEN
      (s0 * (s2 * t2 - s3 * t1) - s1 * (s1 * t2 - s2 * t1) + t0 * (s1 * s3 - s2 * s2)) / det2
      ELSE 0.0 END AS c
  FROM (SELECT *, s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det2,
               s0 * s2 - s1 * s1 AS det1 FROM moments)),
trend AS (
  SELECT entity, year, least(greatest(a + b * (year - mu) + c * (year - mu) * (year - mu), 0.0), 100.0) AS yhat,
         observed
  FROM (SELECT c.*, f.year, true AS observed FROM coef c JOIN fit_rows f USING (entity)
        UNION ALL
        SELECT c.*, (c.last_year + k)::INTEGER AS year, false AS observed
        FROM coef c CROSS JOIN (SELECT unnest(range(1, 6)) AS k) ks)),
naive AS (
  SELECT entity, year, y, yhat FROM (
    SELECT entity, year, target_score AS y, lag(target_score) OVER w AS yhat, lag(year) OVER w AS py
    FROM scores WINDOW w AS (PARTITION BY entity ORDER BY year))
  WHERE py = year - 1),
attr AS (
  SELECT s.entity, s.year, f.feature, f.value, f.phi, m.base,
         m.base + sum(f.phi) OVER (PARTITION BY s.entity, s.year) AS prediction
  FROM scores s
  CROSS JOIN (SELECT avg(target_score) AS base, """ + ", ".join(f"avg({c}) AS m_{c}" for c in PILLAR_COLUMNS) + """ FROM scores) m
  CROSS JOIN LATERAL (VALUES """ + ", ".join(
    f"('{c}', s.{c}, {w} * (s.{c} - m.m_{c}))" for c, (_, w, _, _) in zip(PILLAR_COLUMNS, PILLARS)) + """
  ) AS f(feature, value, phi)),
routes AS (
  SELECT upper(trim(p.code)) AS destination, (r.pos)::INTEGER AS position, r.rt.from_iso3 AS from_entity,
         r.rt.mode AS mode, r.rt.duration_hrs AS duration_hrs
  FROM profiles p, LATERAL (SELECT unnest(p.fastest_routes) AS rt, generate_subscripts(p.fastest_routes, 1) AS pos) r),
enriched AS (
  SELECT *, round_even(bc + 9.5 * hd, 1)::DOUBLE AS cost,
         round_even(least(greatest(br - 1.2 * hd, 35.0), 98.0), 1)::DOUBLE AS reliability,
         round_even(bk + 6.0 * hd, 1)::DOUBLE AS carbon
  FROM (SELECT r.*, CAST(coalesce(duration_hrs, 0) AS DECIMAL(24, 6)) AS hd,
          CASE mode WHEN 'Flight' THEN 240.0 WHEN 'Train' THEN 65.0 WHEN 'Bus' THEN 45.0
                    WHEN 'Ferry' THEN 55.0 ELSE 95.0 END AS bc,
          CASE mode WHEN 'Flight' THEN 72.0 WHEN 'Train' THEN 84.0 WHEN 'Bus' THEN 68.0
                    WHEN 'Ferry' THEN 70.0 ELSE 62.0 END AS br,
          CASE mode WHEN 'Flight' THEN 180.0 WHEN 'Train' THEN 28.0 WHEN 'Bus' THEN 35.0
                    WHEN 'Ferry' THEN 40.0 ELSE 70.0 END AS bk
        FROM routes r))"""

ALL = FEATURES


def _q(body: str) -> str:
    return _with(ALL, body)


_COL = "cost_of_living"


def _cost(field: str) -> str:
    return f"coalesce({_COL}.{field}, 0.0)"


def _money(field: str) -> str:
    return f"CAST({_cost(field)} AS DECIMAL(24, 6))"


_BASE = " + ".join(_money(f) for f in ("monthly_rent_city_1br", "monthly_groceries",
                                      "monthly_transport", "monthly_utilities"))
_TOTAL = _BASE + " + " + _cost("meal_cheap_restaurant")
_READY = ("(coalesce(move_readiness.visa_friction, 58.0) + coalesce(move_readiness.healthcare_access, 64.0)"
          " + coalesce(move_readiness.internet_reliability, 71.0) - 0.6 * coalesce(move_readiness.climate_risk, 54.0)"
          " - 0.6 * coalesce(move_readiness.safety_risk, 52.0)) / 3.0")

ORACLES.update({
    "ingest_indicator_records": _q("SELECT record_id, entity, indicator, year, value, fetched_at FROM paged"),
    "ingest_gho_facts": _q("SELECT fact_id, entity, indicator, year, dim1, value FROM odata"),
    "ingest_entity_registry": _q("SELECT entity, name, region_id FROM entities"),
    "ingest_vintage_workbook": _q("SELECT entity, year, hdi_score FROM vintage"),
    "ingest_snapshot_workbook": _q("SELECT * EXCLUDE (file) FROM snapshot"),
    "coerce_numeric": f"SELECT file, sheet, row, col, {_num('text')} AS value FROM workbook_cells",
    "filter_scope": _q("SELECT record_id, entity, indicator, year, value FROM paged "
                       "WHERE year BETWEEN 2010 AND 2020 AND regexp_full_match(entity, '[A-Z]{3}')"),
    "stream_current_values": _q(
        "SELECT entity, indicator, year, value, fetched_at, record_id FROM paged "
        "QUALIFY row_number() OVER (PARTITION BY entity, indicator, year "
        "ORDER BY fetched_at DESC, record_id DESC) = 1"),
    "stream_landing_volume": (
        "SELECT indicator_code, CAST(fetched_at AS DATE) AS day, count(DISTINCT record_id) AS records, "
        "count(DISTINCT record_id) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS with_value "
        "FROM indicator_records GROUP BY 1, 2"),
    "filter_coverage": _q(
        "SELECT entity, max(n) AS best_count FROM (SELECT entity, indicator, count(DISTINCT year) AS n "
        "FROM paged GROUP BY 1, 2) GROUP BY entity HAVING max(n) >= 5"),
    "observed_entity_names": _q(
        "SELECT entity, name FROM entities WHERE entity IN (SELECT entity FROM paged)"),
    "source_coverage_report": _q(
        "SELECT source, entity, count(*) AS rows, entity IN (SELECT entity FROM paged) AS in_panel FROM ("
        "SELECT 'paged' AS source, entity FROM paged UNION ALL SELECT 'odata', entity FROM odata "
        "UNION ALL SELECT 'vintage', entity FROM vintage UNION ALL SELECT 'snapshot', entity FROM snapshot) "
        "GROUP BY source, entity"),
    "indicator_freshness": _q(
        "SELECT c.source, c.indicator, l.year AS latest_year, l.landed_at, "
        "date_diff('day', make_date(l.year, 1, 1), CAST(l.landed_at AS DATE)) AS lag_days "
        "FROM (SELECT DISTINCT source, column_name AS indicator FROM indicator_catalog) c LEFT JOIN ("
        "SELECT source, indicator, year, min(landed_at) AS landed_at FROM ("
        "SELECT 'paged' AS source, indicator, year, fetched_at AS landed_at FROM paged "
        "UNION ALL SELECT 'odata', indicator, year, date_modified FROM odata "
        "UNION ALL SELECT 'vintage', 'hdi_score', year, landed_at FROM vintage LEFT JOIN workbook_files USING (file) "
        "WHERE hdi_score IS NOT NULL "
        "UNION ALL SELECT 'snapshot', indicator, year, landed_at FROM ("
        "UNPIVOT snapshot ON epi_score, air_quality_score, ecosystem_vitality_score, water_sanitation_score "
        "INTO NAME indicator VALUE value) LEFT JOIN workbook_files USING (file)) GROUP BY source, indicator, year "
        "QUALIFY row_number() OVER (PARTITION BY source, indicator ORDER BY year DESC) = 1) l "
        "ON c.source = l.source AND c.indicator = l.indicator"),
    "build_panel_raw": _q("SELECT * FROM panel_raw"),
    "missingness_profile": _q(
        "SELECT column_name, null_share, n_rows, n_entities, avg(null_share) OVER () AS mean_null_share FROM ("
        + " UNION ALL ".join(
            f"SELECT '{m}' AS column_name, count(*) FILTER (WHERE {m} IS NULL) / count(*) AS null_share, "
            f"count(*) AS n_rows, count(DISTINCT entity) AS n_entities FROM panel_raw" for m in MEASURES)
        + ")"),
    "fill_and_clip_panel": _q("SELECT * FROM panel_filled"),
    "impute_forward_only": _q(
        "SELECT entity, year, " + ", ".join(
            f"last_value({m} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY year "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}"
            for m in ("life_expectancy", "gdp_per_capita_ppp", "hdi_score")) + " FROM panel_raw"),
    "engineer_features": _q(
        "SELECT entity, year, feature, value FROM feat_wide UNPIVOT INCLUDE NULLS (value FOR feature IN ("
        + ", ".join([*(c for m in MEASURES for c in (m, f"{m}_lag1", f"{m}_lag2")), *(f"{m}_roc" for m in ROC),
                     *(n for n, _, _ in INTERACT), "year_since_2000"]) + "))"),
    "one_hot_entity": _q(
        "SELECT p.entity, p.year, (dense_rank() OVER (ORDER BY p.entity) - 1)::INTEGER AS index, "
        "(count(DISTINCT p.entity) OVER ())::INTEGER AS size FROM panel_filled p"),
    "refresh_full_rebuild": _q("SELECT entity, year, target_score FROM scores"),
    "score_index": _q("SELECT entity, year, target_score, " + ", ".join(PILLAR_COLUMNS) + " FROM scores"),
    "reweight_scores": _q(
        "SELECT entity, year, " + " + ".join(
            f"least(greatest(coalesce({c}, (SELECT median({c}) FROM scores)), 0.0), 100.0) * {w} / 6.0"
            for c, w in (("pillar_health", 1), ("pillar_economy", 1), ("pillar_education", 0),
                         ("pillar_environment", 3), ("pillar_safety_infra", 1))) + " AS score FROM scores"),
    "score_sanity": _q(
        "SELECT entity, mean_score, (row_number() OVER (ORDER BY mean_score DESC, entity))::INTEGER AS rank, "
        "(SELECT min(target_score) FROM scores) AS overall_min, (SELECT max(target_score) FROM scores) "
        "AS overall_max, (SELECT avg(target_score) FROM scores) AS overall_mean FROM ("
        "SELECT entity, avg(target_score) AS mean_score FROM scores GROUP BY entity)"),
    "pillar_rollup_by_region": _q(
        "SELECT CASE WHEN grouping(region_id) = 1 THEN 'all' WHEN grouping(nation) = 1 THEN 'region' "
        "ELSE 'nation' END AS level, region_id, nation, avg(target_score) AS mean_score, count(*) AS n "
        "FROM (SELECT l.target_score, substr(l.entity, 1, 3) AS nation, e.region_id FROM latest l "
        "LEFT JOIN entities e ON e.entity = substr(l.entity, 1, 3)) GROUP BY ROLLUP (region_id, nation)"),
    "rank_latest": _q("SELECT entity, name, score, rank FROM ranked"),
    "top_bottom": _q(
        "SELECT 'top' AS side, rank::INTEGER AS position, entity, score FROM ranked WHERE rank <= 10 "
        "UNION ALL SELECT 'bottom', ((SELECT max(rank) FROM ranked) - rank + 1)::INTEGER, entity, score "
        "FROM ranked WHERE rank > (SELECT max(rank) FROM ranked) - 10"),
    "entity_scorecard": _q(
        "SELECT r.entity, r.score, r.rank, (SELECT count(*) FROM ranked) AS field, r.score - p.target_score "
        "AS change FROM ranked r LEFT JOIN scores p ON p.entity = r.entity "
        "AND p.year = (SELECT max(year) FROM scores) - 1"),
    "pillar_breakdown": _q(
        "SELECT entity, label, value FROM (" + " UNION ALL ".join(
            f"SELECT entity, '{c[7:].replace('_', ' ').title()}' AS label, {c} AS value FROM latest"
            for c in PILLAR_COLUMNS) + ")"),
    "compare_entities": _q(
        "SELECT a.entity AS entity_a, b.entity AS entity_b, coalesce(ra.score, 0.0) AS score_a, "
        "coalesce(rb.score, 0.0) AS score_b, coalesce(ra.rank, 0) AS rank_a, coalesce(rb.rank, 0) AS rank_b, "
        "coalesce(la.pillar_health, 0.0) AS health_a, coalesce(lb.pillar_health, 0.0) AS health_b FROM "
        "(SELECT entity, row_number() OVER (ORDER BY entity) AS pos, count(*) OVER () AS n FROM ranked "
        " WHERE regexp_full_match(entity, '[A-Z]{3}')) a "
        "JOIN (SELECT entity, row_number() OVER (ORDER BY entity) AS pos FROM ranked "
        " WHERE regexp_full_match(entity, '[A-Z]{3}')) b ON b.pos = a.pos % a.n + 1 "
        "LEFT JOIN ranked ra ON ra.entity = a.entity LEFT JOIN ranked rb ON rb.entity = b.entity "
        "LEFT JOIN latest la ON la.entity = a.entity LEFT JOIN latest lb ON lb.entity = b.entity "
        "WHERE a.entity <> b.entity"),
    "score_history": _q(
        "SELECT s.entity, coalesce(e.name, s.entity) AS name, s.year, s.target_score AS score FROM scores s "
        "LEFT JOIN entities e ON e.entity = s.entity WHERE regexp_full_match(s.entity, '[A-Z]{3}')"),
    "entity_rank_mobility": _q(
        "SELECT entity, min(year) AS first_year, max(year) AS last_year, arg_min(rank, year) AS first_rank, "
        "arg_max(rank, year) AS last_rank, arg_min(rank, year) - arg_max(rank, year) AS rank_change, "
        "first(move ORDER BY abs(move) DESC NULLS LAST, year) AS largest_move, "
        "first(CASE WHEN move IS NOT NULL THEN year END ORDER BY abs(move) DESC NULLS LAST, year) AS move_year FROM ("
        "SELECT entity, year, rank, lag(rank) OVER (PARTITION BY entity ORDER BY year) - rank AS move FROM ("
        "SELECT entity, year, row_number() OVER (PARTITION BY year ORDER BY target_score DESC, entity) AS rank "
        "FROM scores WHERE target_score IS NOT NULL)) GROUP BY entity"),
    "explore_panel": _q(
        "SELECT coalesce(e.name, p.entity) AS name, p.entity, p.year, p.life_expectancy FROM panel_filled p "
        "LEFT JOIN entities e ON e.entity = p.entity WHERE p.entity = (SELECT trim(countryiso3code) "
        "FROM indicator_records WHERE trim(countryiso3code) IN (SELECT entity FROM panel_filled "
        "WHERE regexp_full_match(entity, '[A-Z]{3}')) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"),
    "dashboard_reweighted_ranking": _q(
        "SELECT entity, score, row_number() OVER (ORDER BY score DESC, entity) AS rank FROM (SELECT entity, "
        "year, " + " + ".join(
            f"least(greatest(coalesce({c}, (SELECT median({c}) FROM scores)), 0.0), 100.0) * {w} / 6.0"
            for c, w in (("pillar_health", 1), ("pillar_economy", 1), ("pillar_education", 0),
                         ("pillar_environment", 3), ("pillar_safety_infra", 1)))
        + " AS score FROM scores WHERE year BETWEEN 2005 AND 2015) WHERE year = (SELECT max(year) FROM scores "
        "WHERE year BETWEEN 2005 AND 2015)"),
    "check_additivity": _q(
        "SELECT max(abs(base + s - prediction)) AS max_error, max(abs(base + s - prediction)) < 0.1 AS passed "
        "FROM (SELECT entity, year, any_value(base) AS base, sum(phi) AS s, any_value(prediction) AS prediction "
        "FROM attr GROUP BY entity, year)"),
    "global_importance": _q(
        "SELECT feature, importance, rank::INTEGER AS rank FROM (SELECT feature, avg(abs(phi)) AS importance, "
        "row_number() OVER (ORDER BY avg(abs(phi)) DESC, feature) AS rank FROM attr GROUP BY feature) "
        "WHERE rank <= 20"),
    "attribution_dependence": _q(
        "SELECT entity, year, feature, value, phi FROM attr WHERE feature IN (SELECT feature FROM attr "
        "GROUP BY feature ORDER BY avg(abs(phi)) DESC, feature LIMIT 5)"),
    "entity_drivers": _q(
        "SELECT entity, feature, mean_phi, rank::INTEGER AS rank FROM (SELECT entity, feature, avg(phi) AS mean_phi, "
        "row_number() OVER (PARTITION BY entity ORDER BY abs(avg(phi)) DESC, feature) AS rank FROM attr "
        "GROUP BY entity, feature) WHERE rank <= 15"),
    "attribution_waterfall": _q(
        "SELECT entity, feature AS bar, pos::INTEGER AS position, phi, base + sum(phi) OVER (PARTITION BY entity "
        "ORDER BY pos) AS running_total FROM (SELECT a.*, row_number() OVER (PARTITION BY a.entity ORDER BY "
        "abs(a.phi) DESC, a.feature) AS pos FROM attr a WHERE a.year = (SELECT max(year) FROM attr) AND a.entity IN "
        "(SELECT entity FROM attr WHERE year = (SELECT max(year) FROM attr) GROUP BY entity "
        "ORDER BY any_value(prediction) DESC, entity LIMIT 30))"),
    "check_raw": (
        "SELECT * FROM (VALUES ('columns', 0::BIGINT, true)) t(\"check\", violations, passed) UNION ALL "
        "SELECT 'key_null', count(*) FILTER (WHERE trim(countryiso3code) IS NULL OR trim(countryiso3code) = ''), "
        "count(*) FILTER (WHERE trim(countryiso3code) IS NULL OR trim(countryiso3code) = '') = 0 "
        "FROM indicator_records UNION ALL "
        f"SELECT 'key_format', count(*) FILTER (WHERE trim(countryiso3code) <> '' AND NOT regexp_full_match("
        f"trim(countryiso3code), '{ENTITY_CODE}')), count(*) FILTER (WHERE trim(countryiso3code) <> '' AND NOT "
        f"regexp_full_match(trim(countryiso3code), '{ENTITY_CODE}')) = 0 FROM indicator_records UNION ALL "
        "SELECT 'year_range', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]+') AND "
        "TRY_CAST(date AS INTEGER) BETWEEN 2000 AND 2024, false)), count(*) FILTER (WHERE NOT coalesce("
        "regexp_full_match(date, '[0-9]+') AND TRY_CAST(date AS INTEGER) BETWEEN 2000 AND 2024, false)) = 0 "
        "FROM indicator_records"),
    "check_scores": _q(
        "SELECT \"check\", violations, violations = 0 AS passed FROM ("
        "SELECT 'bounds' AS \"check\", count(*) FILTER (WHERE target_score IS NULL OR target_score < 0 OR "
        "target_score > 100) AS violations FROM scores UNION ALL SELECT 'unique_key', (SELECT count(*) FROM "
        "(SELECT entity, year FROM scores GROUP BY 1, 2 HAVING count(*) > 1)) UNION ALL SELECT 'min_entities', "
        "greatest(0, 40 - (SELECT count(DISTINCT entity) FROM scores)))"),
    "enrich_routes": _q(
        "SELECT destination, position, from_entity, mode, duration_hrs, cost, reliability, carbon FROM enriched"),
    "top_routes": _q(
        "SELECT destination, rank::INTEGER AS rank, position, value FROM (SELECT destination, position, "
        "-reliability + 0.08 * cost + 2.5 * coalesce(duration_hrs, 0) AS value, row_number() OVER (PARTITION BY "
        "destination ORDER BY -reliability + 0.08 * cost + 2.5 * coalesce(duration_hrs, 0), position) AS rank "
        "FROM enriched) WHERE rank <= 5"),
    "best_route_between": _q(
        "SELECT a AS entity_a, b AS entity_b, CASE WHEN mab IS NOT NULL AND (mba IS NULL OR mab > mba) THEN a "
        "ELSE b END AS chosen_from, CASE WHEN mab IS NOT NULL AND (mba IS NULL OR mab > mba) THEN mab ELSE mba "
        "END AS merit FROM (SELECT a, b, arg_min(merit, position) FILTER (WHERE from_entity = a) AS mab, "
        "arg_min(merit, position) FILTER (WHERE from_entity = b) AS mba FROM (SELECT least(from_entity, "
        "destination) AS a, greatest(from_entity, destination) AS b, from_entity, position, reliability - "
        "0.08 * cost - 3.0 * coalesce(duration_hrs, 0) - 0.02 * carbon AS merit FROM enriched WHERE "
        "from_entity IS NOT NULL AND from_entity <> destination) GROUP BY a, b)"),
    "default_routes": (
        "WITH ring AS (SELECT upper(trim(code)) AS entity, coalesce(len(fastest_routes), 0) = 0 AS empty, "
        "row_number() OVER (ORDER BY upper(trim(code))) - 1 AS pos, count(*) OVER () AS n FROM profiles) "
        "SELECT d.entity AS destination, o.off::INTEGER AS offset, s.entity AS from_entity, o.mode, o.dur AS "
        "duration_hrs FROM ring d CROSS JOIN (VALUES (-1, 'Flight', 2.5), (1, 'Train', 5.0), (2, 'Bus', 8.0)) "
        "o(off, mode, dur) JOIN ring s ON s.pos = ((d.pos + o.off) % d.n + d.n) % d.n WHERE d.empty"),
})

# The index as it was before records landed from 2025 on, and every setting of the weight sliders.
EARLIER = SCORES.replace("AND r.value IS NOT NULL", "AND r.fetched_at < TIMESTAMP '2025-01-01' AND r.value IS NOT NULL")
SETTINGS = ("SELECT a, b, c, d, 20 - a - b - c - d AS e FROM range(21) t(a), range(21) u(b), range(21) v(c), "
            "range(21) w(d) WHERE a + b + c + d <= 20")

ORACLES.update({
    "compare_releases": (
        "SELECT coalesce(o.entity, n.entity) AS entity, o.score AS old_score, n.score AS new_score, "
        "n.score - o.score AS score_change, o.rank AS old_rank, n.rank AS new_rank, o.rank - n.rank AS rank_change "
        f"FROM ({_with(EARLIER, 'SELECT * FROM ranked')}) o FULL JOIN ({_with(SCORES, 'SELECT * FROM ranked')}) n "
        "ON o.entity = n.entity"),
    "weight_sensitivity": _q(
        "SELECT entity, min(rank) AS best_rank, max(rank) AS worst_rank, avg(rank) AS mean_rank, "
        "count(*) FILTER (WHERE rank <= 10) AS top_ten FROM (SELECT entity, rank() OVER (PARTITION BY a, b, c, d "
        "ORDER BY round(" + " + ".join(f"{part} / 20.0::DOUBLE * {column}" for part, column in zip("abcde", (
            "pillar_health", "pillar_economy", "pillar_environment", "pillar_education", "pillar_safety_infra")))
        + f", 6) DESC) AS rank FROM latest CROSS JOIN ({SETTINGS})) GROUP BY entity"),
    "unresolved_entities": _q("""
SELECT u.source, u.code, u.name, u.rows,
  CASE (SELECT count(*) FROM entities e WHERE lower(trim(e.entity)) = lower(trim(u.code)))
    WHEN 1 THEN (SELECT min(entity) FROM entities e WHERE lower(trim(e.entity)) = lower(trim(u.code)))
    WHEN 0 THEN (SELECT CASE WHEN count(*) = 1 THEN min(entity) END FROM entities e
                 WHERE trim(u.name) <> '' AND lower(trim(e.name)) = lower(trim(u.name))) END AS suggested
FROM (
  SELECT source, code, name, count(*) AS rows FROM (
    SELECT 'paged' AS source, trim(coalesce(countryiso3code, '')) AS code, trim(coalesce(country_value, '')) AS name
    FROM (SELECT DISTINCT ON (record_id) * FROM indicator_records)
    WHERE trim(coalesce(countryiso3code, '')) NOT IN (SELECT trim(id) FROM entity_registry)
    UNION ALL SELECT 'odata', spatial_dim, '' FROM gho_facts
    WHERE spatial_dim_type = 'COUNTRY' AND spatial_dim NOT IN (SELECT trim(id) FROM entity_registry)
    UNION ALL SELECT 'vintage', trim(coalesce(code_text, '')), trim(coalesce(country_text, ''))
    FROM v_rows LEFT JOIN entity_aliases a ON a.alias = trim(country_text)
    WHERE """ + _resolved("code_text", "country_text") + """ IS NULL
    UNION ALL SELECT 'snapshot', trim(coalesce(code_text, '')), trim(coalesce(country_text, ''))
    FROM s_rows LEFT JOIN entity_aliases a ON a.alias = trim(country_text)
    WHERE """ + _resolved("code_text", "country_text") + """ IS NULL)
  WHERE code <> '' OR name <> '' GROUP BY ALL) u"""),
})

_DENSE = [*MEASURES, *(f"{m}_lag{k}" for k in (1, 2) for m in MEASURES), *(f"{m}_roc" for m in ROC), *(n for n, _, _ in INTERACT)]
# Per pillar indicator: name, pillar, component, and what one point of the component adds to the score.
_COMPONENTS = [
    (c, name, f"(100.0 - {c})" if c in neg else c, f"{w}::DOUBLE / (" + " + ".join(f"({k} IS NOT NULL)::INTEGER" for k in pos + neg) + ")")
    for name, w, pos, neg in PILLARS for c in pos + neg]

ORACLES.update({
    "observation_history": _q("""
SELECT entity, indicator, year, (row_number() OVER k)::INTEGER AS version, value, fetched_at AS valid_from,
       lead(fetched_at) OVER k AS valid_to
FROM (SELECT *, lag(value) OVER (PARTITION BY entity, indicator, year ORDER BY fetched_at) AS earlier
      FROM (SELECT * FROM paged QUALIFY record_id = max(record_id) OVER (PARTITION BY entity, indicator, year, fetched_at)))
WHERE value IS DISTINCT FROM earlier
WINDOW k AS (PARTITION BY entity, indicator, year ORDER BY fetched_at)"""),
    "explain_score_change": _q("SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT n.entity, n.year, '{c}' AS indicator, '{pillar}' AS pillar, {share} * ({value} - lag({value}) OVER "
        f"(PARTITION BY n.entity ORDER BY n.year)) AS contribution, (SELECT r.{c} IS NOT NULL FROM panel_raw r "
        "WHERE r.entity = n.entity AND r.year = n.year) AS observed FROM norm n"
        for c, pillar, value, share in _COMPONENTS) + ") WHERE contribution IS NOT NULL"),
    "improvement_levers": _q(
        "SELECT entity, indicator, new_score, (SELECT 1 + count(*) FROM latest o WHERE round(o.target_score, 6) > "
        "round(l.target_score, 6)) AS rank, (SELECT 1 + count(*) FROM latest o WHERE round(o.target_score, 6) > "
        "round(l.new_score, 6)) AS new_rank FROM (SELECT c.entity, indicator, s.target_score, s.target_score + share * "
        "(median - value) AS new_score FROM (" + " UNION ALL ".join(
            f"SELECT entity, year, '{c}' AS indicator, {value} AS value, {share} AS share, median({value}) OVER () AS median "
            "FROM norm WHERE year = (SELECT max(year) FROM norm)" for c, _, value, share in _COMPONENTS)
        + ") c JOIN latest s ON s.entity = c.entity WHERE value < median - 0.000001) l"),
    "refresh_incremental": _q(
        "SELECT s.entity, s.year, s.target_score, count(p.record_id) AS new_records FROM scores s LEFT JOIN paged p "
        "ON p.entity = s.entity AND p.year = s.year AND p.fetched_at >= TIMESTAMP '2025-01-01' GROUP BY ALL"),
})
