"""Reference SQL for DuckDB over the input tables registered as views.

Each constant states, as plain SQL, what one job returns; the test suite runs
both and compares them.  The SQL is written for clarity, not speed: window
ranking where the jobs use keyed aggregates, for instance.
"""

from __future__ import annotations

DECIMAL_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _decimal(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _repair_ctes(src: str, col: str, limit: float, out: str, prefix: str) -> str:
    """CTE chain adding column ``out``: the repaired coordinate of ``col``."""
    p = prefix
    return f"""
{p}1 AS (SELECT *, replace({_trim(col)}, ',', '.') AS {p}_t FROM {src}),
{p}2 AS (SELECT *, CASE WHEN length({p}_t) - length(replace({p}_t, '.', '')) > 1
           THEN (CASE WHEN starts_with({p}_t, '-') THEN '-' ELSE '' END) || regexp_replace({p}_t, '[^0-9]', '', 'g')
           ELSE {p}_t END AS {p}_s FROM {p}1),
{p}3 AS (SELECT *, {_decimal(p + '_s')} AS {p}_v FROM {p}2),
{p}4 AS (SELECT *, CASE WHEN abs({p}_v) <= {limit} THEN 0 ELSE CAST(ceil(log10(abs({p}_v) / {limit})) AS INTEGER) END AS {p}_k0 FROM {p}3),
{p}5 AS (SELECT *, CASE WHEN {p}_k0 > 0 AND abs({p}_v) / pow(10.0, {p}_k0 - 1) <= {limit} THEN {p}_k0 - 1 ELSE {p}_k0 END AS {p}_k1 FROM {p}4),
{p}6 AS (SELECT *, CASE WHEN abs({p}_v) / pow(10.0, {p}_k1) > {limit} THEN {p}_k1 + 1 ELSE {p}_k1 END AS {p}_k FROM {p}5),
{p}7 AS (SELECT * EXCLUDE ({p}_t, {p}_s, {p}_v, {p}_k0, {p}_k1, {p}_k), round({p}_v / pow(10.0, {p}_k), 6) AS {out} FROM {p}6)"""


CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, fecha, lat_text, long_text, dpto, loc
      ORDER BY loaded_at DESC, precip_mm_mes DESC NULLS LAST, precip_mm_dia DESC NULLS LAST,
               lat_grid DESC NULLS LAST, long_grid DESC NULLS LAST, t2m DESC NULLS LAST,
               t2m_max DESC NULLS LAST, t2m_min DESC NULLS LAST, rh2m DESC NULLS LAST) AS _rn
    FROM rain_points) WHERE _rn = 1)"""

PANEL_CTES = (
    "WITH"
    + CURRENT_CTE
    + ","
    + _repair_ctes("cur", "lat_text", 90.0, "latitud", "la")
    + ","
    + _repair_ctes("la7", "long_text", 180.0, "longitud", "lo")
    + f""",
conformed AS (SELECT *, {_trim('dpto')} AS dpto_t, {_trim('loc')} AS loc_t FROM lo7),
panel AS (
  SELECT fecha, latitud, longitud, dpto_t AS dpto, loc_t AS loc,
    avg(CASE WHEN source = 'CHIRPS' THEN precip_mm_mes END) AS p_chirps_mm_mes,
    avg(CASE WHEN source = 'GPCC' THEN precip_mm_mes END) AS p_gpcc_mm_mes,
    avg(CASE WHEN source = 'NOAA' THEN precip_mm_mes END) AS p_noaa_mm_mes,
    avg(CASE WHEN source = 'NOAA' THEN precip_mm_dia END) AS p_noaa_mm_dia,
    avg(CASE WHEN source = 'NASA' THEN precip_mm_dia END) AS p_nasa_mm_dia,
    avg(CASE WHEN source = 'NASA' THEN precip_mm_dia END) * dayofmonth(last_day(fecha)) AS p_nasa_mm_mes,
    avg(CASE WHEN source = 'NASA' THEN t2m END) AS t2m,
    avg(CASE WHEN source = 'NASA' THEN t2m_max END) AS t2m_max,
    avg(CASE WHEN source = 'NASA' THEN t2m_min END) AS t2m_min,
    avg(CASE WHEN source = 'NASA' THEN rh2m END) AS rh2m
  FROM conformed GROUP BY fecha, latitud, longitud, dpto_t, loc_t)"""
)

SEASON_CTES = """,
seasoned AS (
  SELECT *,
    CASE WHEN month(fecha) IN (12, 1, 2) THEN 'Verano' WHEN month(fecha) IN (3, 4, 5) THEN 'Otoño'
         WHEN month(fecha) IN (6, 7, 8) THEN 'Invierno' ELSE 'Primavera' END AS estacion,
    CAST(year(fecha) + CASE WHEN month(fecha) = 12 THEN 1 ELSE 0 END AS INTEGER) AS anio_estacional
  FROM panel),
long AS (
  SELECT fecha, latitud, longitud, dpto, loc, estacion, anio_estacional, fuente, valor FROM seasoned
  UNPIVOT INCLUDE NULLS (valor FOR fuente IN (p_chirps_mm_mes, p_gpcc_mm_mes, p_noaa_mm_mes, p_nasa_mm_mes)))"""

RAIN_PANEL_SQL = PANEL_CTES + "\nSELECT * FROM panel"

SOURCE_COVERAGE_SQL = (
    PANEL_CTES
    + """
SELECT 'p_chirps_mm_mes' AS variable, count(p_chirps_mm_mes) AS no_nulos FROM panel
UNION ALL SELECT 'p_noaa_mm_mes', count(p_noaa_mm_mes) FROM panel
UNION ALL SELECT 'p_gpcc_mm_mes', count(p_gpcc_mm_mes) FROM panel
UNION ALL SELECT 'p_nasa_mm_mes', count(p_nasa_mm_mes) FROM panel"""
)

PANEL_STAGE_COUNTS_SQL = (
    PANEL_CTES
    + """
SELECT lower(source) AS stage, count(*) AS n_rows FROM cur GROUP BY source
UNION ALL SELECT 'fused', count(*) FROM panel"""
)

_MEASURES = [
    "p_chirps_mm_mes", "p_gpcc_mm_mes", "p_noaa_mm_mes", "p_noaa_mm_dia", "p_nasa_mm_dia",
    "p_nasa_mm_mes", "t2m", "t2m_max", "t2m_min", "rh2m",
]

PANEL_PROFILE_SQL = (
    PANEL_CTES
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS column_name, min({m}) AS min, quantile_cont({m}, 0.25) AS q1, "
        f"quantile_cont({m}, 0.5) AS median, avg({m}) AS mean, quantile_cont({m}, 0.75) AS q3, "
        f"max({m}) AS max, count(*) - count({m}) AS n_missing FROM panel"
        for m in _MEASURES
    )
)

REPAIRED_COORDINATES_SQL = (
    "WITH texts AS (SELECT DISTINCT 'lat' AS axis, lat_text AS text FROM rain_points),"
    + _repair_ctes("texts", "text", 90.0, "value", "la")
    + ", ltexts AS (SELECT DISTINCT 'long' AS axis, long_text AS text FROM rain_points),"
    + _repair_ctes("ltexts", "text", 180.0, "value", "lo")
    + "\nSELECT axis, text, value FROM la7 UNION ALL SELECT axis, text, value FROM lo7"
)

SEASONAL_TOTALS_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """
SELECT latitud, longitud, dpto, loc, CAST(sum(CAST(valor AS DECIMAL(38,10))) AS DOUBLE) AS precipitacion,
       count(valor) AS n_meses, least(greatest(CAST(sum(CAST(valor AS DECIMAL(38,10))) AS DOUBLE) * 0.04, 6.0), 35.0) AS radio
FROM long
WHERE fuente = 'p_chirps_mm_mes' AND estacion = 'Verano'
  AND anio_estacional = (SELECT max(anio_estacional) FROM seasoned)
GROUP BY latitud, longitud, dpto, loc
HAVING count(valor) > 0"""
)

_SUMMARY_COLUMNS = """
  CASE WHEN count(t) > 0 THEN count(t) END AS n_puntos_validos,
  CAST(round_even(CAST(sum(t) / count(t) AS DECIMAL(38,10)), 2) AS DOUBLE) AS promedio_mm,
  round_even(CAST(max(t) AS DOUBLE), 2) AS maximo_mm,
  round_even(CAST(min(t) AS DOUBLE), 2) AS minimo_mm,
  round_even(CASE WHEN avg(CAST(t AS DOUBLE)) <> 0 AND count(t) > 1
    THEN 100 * stddev_samp(CAST(t AS DOUBLE)) / avg(CAST(t AS DOUBLE)) END, 2) AS coef_variacion_pct"""

SEASONAL_SUMMARY_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """,
totals AS (
  SELECT sum(CAST(valor AS DECIMAL(38,10))) AS t FROM long
  WHERE fuente = 'p_chirps_mm_mes' AND estacion = 'Verano'
    AND anio_estacional = (SELECT max(anio_estacional) FROM seasoned)
  GROUP BY latitud, longitud, dpto, loc HAVING count(valor) > 0)
SELECT"""
    + _SUMMARY_COLUMNS
    + "\nFROM totals"
)

SEASONAL_REPORT_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """,
totals AS (
  SELECT fuente, anio_estacional, estacion, CASE WHEN count(valor) > 0 THEN sum(CAST(valor AS DECIMAL(38,10))) END AS t
  FROM long GROUP BY fuente, anio_estacional, estacion, latitud, longitud, dpto, loc)
SELECT fuente, anio_estacional, estacion,"""
    + _SUMMARY_COLUMNS
    + "\nFROM totals GROUP BY fuente, anio_estacional, estacion"
)

SEASONAL_SERIES_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """
SELECT estacion, anio_estacional, fuente,
  avg(valor) AS promedio_espacial_mm, stddev_samp(valor) AS sd_espacial_mm, count(valor) AS n_validos,
  CASE WHEN stddev_samp(valor) IS NOT NULL THEN greatest(0, avg(valor) - stddev_samp(valor)) END AS y_min,
  avg(valor) + stddev_samp(valor) AS y_max,
  make_date(anio_estacional, 1, 1) AS fecha_eje
FROM long GROUP BY estacion, anio_estacional, fuente"""
)

SEASONAL_YEAR_LIST_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """
SELECT DISTINCT anio_estacional, estacion,
  (anio_estacional = (SELECT max(anio_estacional) FROM seasoned) AND estacion = 'Verano') AS is_default
FROM seasoned"""
)

MONTHLY_RAIN_ANOMALY_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """
SELECT fecha, latitud, longitud, dpto, loc, fuente, valor,
  avg(valor) OVER w AS climatologia, valor - avg(valor) OVER w AS anomaly_mm, count(valor) OVER w AS n_years
FROM long WHERE valor IS NOT NULL
WINDOW w AS (PARTITION BY latitud, longitud, dpto, loc, fuente, month(fecha))"""
)

SOURCE_BIAS_BY_DEPARTMENT_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """,
pairs AS (
  SELECT dpto, estacion, fuente, otro, p_chirps_mm_mes AS c FROM seasoned
  UNPIVOT (otro FOR fuente IN (p_gpcc_mm_mes, p_noaa_mm_mes, p_nasa_mm_mes))
  WHERE p_chirps_mm_mes IS NOT NULL AND otro IS NOT NULL)
SELECT dpto, estacion, fuente, count(*) AS n_pairs, avg(otro - c) AS mean_diff_mm,
  avg(abs(otro - c)) AS mean_abs_diff_mm, CASE WHEN sum(c) > 0 THEN sum(otro) / sum(c) END AS ratio
FROM pairs GROUP BY dpto, estacion, fuente"""
)

ANNUAL_RAIN_TREND_SQL = (
    PANEL_CTES
    + SEASON_CTES
    + """,
years AS (
  SELECT latitud, longitud, dpto, loc, fuente, year(fecha) AS anio, sum(valor) AS total
  FROM long GROUP BY latitud, longitud, dpto, loc, fuente, year(fecha) HAVING count(valor) = 12)
SELECT latitud, longitud, dpto, loc, fuente, count(*) AS n_years,
  regr_slope(total, anio) AS slope_mm_per_year, regr_intercept(total, anio) AS intercept, avg(total) AS mean_total
FROM years GROUP BY latitud, longitud, dpto, loc, fuente HAVING count(*) >= 3"""
)

RAIN_DELIVERY_AUDIT_SQL = """
WITH g AS (
  SELECT *, count(*) AS k FROM rain_points
  GROUP BY ALL),
f AS (SELECT *, min(loaded_at) OVER (PARTITION BY source, fecha, lat_text, long_text, dpto, loc) AS first_load FROM g)
SELECT source, CAST(loaded_at AS DATE) AS load_day, sum(k) AS n_rows, sum(k - 1) AS n_exact_repeats,
  sum(CASE WHEN loaded_at > first_load THEN k ELSE 0 END) AS n_revisions,
  CAST(max(date_diff('day', fecha, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM f GROUP BY source, CAST(loaded_at AS DATE)"""

INDEX_PERIOD_SQL = """
WITH d AS (
  SELECT 'rain_points' AS table_name, fecha FROM rain_points
  UNION ALL SELECT 'raster_strips', fecha FROM raster_strips
  UNION ALL SELECT 'grid_cells', CAST(time AS DATE) FROM grid_cells)
SELECT table_name, min(fecha) AS min_fecha, max(fecha) AS max_fecha, count(fecha) AS n_rows FROM d GROUP BY table_name
UNION ALL SELECT 'all', min(fecha), max(fecha), count(fecha) FROM d"""

RASTER_MONTH_COVERAGE_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS fecha FROM range(DATE '2014-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT date_trunc('month', fecha) AS fecha, count(DISTINCT (x0, y0)) AS n_tiles, count(*) AS n_strips,
    sum(len(vals)) AS n_pixels, sum(len(list_filter(vals, lambda v: v = -9999))) AS nodata
  FROM raster_strips GROUP BY 1)
SELECT m.fecha, coalesce(n_tiles, 0) AS n_tiles, coalesce(n_strips, 0) AS n_strips,
  CAST(coalesce(n_pixels, 0) AS BIGINT) AS n_pixels,
  CASE WHEN coalesce(n_pixels, 0) > 0 THEN nodata / n_pixels END AS nodata_share
FROM months m LEFT JOIN s ON CAST(s.fecha AS DATE) = m.fecha"""

REGION_MEAN_RAIN_SQL = """
WITH g AS (SELECT product, max(lon) AS gmax FROM grid_cells GROUP BY product),
c AS (
  SELECT c.product, c.time, c.lat, CASE WHEN g.gmax > 180 AND c.lon > 180 THEN c.lon - 360 ELSE c.lon END AS lon, c.value
  FROM grid_cells c JOIN g USING (product) WHERE c.variable = 'precip')
SELECT product, time, avg(value) AS mean_value, count(*) AS n_cells
FROM c WHERE lat BETWEEN -37 AND -30 AND lon BETWEEN -65 AND -58 GROUP BY product, time"""

def _LOCALE(x: str) -> str:
    return _decimal(f"replace(replace({x}, '.', ''), ',', '.')")


def _harvest_year(x: str) -> str:
    t = _trim(x)
    first = rf"regexp_extract({t}, '^(\d{{4}})/(\d{{2}}|\d{{4}})$', 1)"
    second = rf"regexp_extract({t}, '^(\d{{4}})/(\d{{2}}|\d{{4}})$', 2)"
    return f"""(CASE
      WHEN length({second}) = 4 THEN CAST({second} AS INTEGER)
      WHEN length({second}) = 2 THEN CAST(CAST({first} AS INTEGER) // 100 * 100 + CAST({second} AS INTEGER)
           + CASE WHEN CAST({second} AS INTEGER) < CAST({first} AS INTEGER) % 100 THEN 100 ELSE 0 END AS INTEGER)
      WHEN regexp_full_match({t}, '\\d{{4}}') THEN CAST({t} AS INTEGER) END)"""


def _slug(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace(strip_accents(lower({_trim(x)})), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"
    )


def _fold(x: str) -> str:
    return f"upper(strip_accents({_trim(x)}))"


CROP_DUMP_TYPED_SQL = f"""
SELECT {_trim('provincia')} AS provincia, {_trim('departamento')} AS departamento, {_trim('cultivo')} AS cultivo,
  {_trim('campana')} AS campana, {_harvest_year('campana')} AS anio_cosecha, {_slug('cultivo')} AS cultivo_col,
  {_LOCALE('sup_sembrada_ha')} AS sup_sembrada_ha, {_LOCALE('sup_cosechada_ha')} AS sup_cosechada_ha,
  {_LOCALE('produccion_tn')} AS produccion_tn, {_LOCALE('rendimiento_kg_ha')} AS rendimiento_kg_ha
FROM crop_records"""

CROP_CATALOG_VALUES_SQL = f"""
SELECT kind, value, count(*) AS n_rows FROM (
  SELECT 'cultivo' AS kind, {_trim('cultivo')} AS value FROM crop_records
  UNION ALL SELECT 'campana', {_trim('campana')} FROM crop_records
  UNION ALL SELECT 'departamento', {_trim('departamento')} FROM crop_records)
GROUP BY kind, value"""

_WANTED = "('TRIGO TOTAL', 'MAIZ', 'GIRASOL', 'SORGO')"

_MATCHED_CTES = f"""
WITH spell AS (SELECT DISTINCT dpto AS dpto_loc, {_fold('dpto')} AS f FROM localities WHERE dpto IS NOT NULL),
facts AS (
  SELECT id_provincia, provincia, id_departamento, departamento, id_cultivo, cultivo, id_campana, campana,
    {_LOCALE('sup_sembrada_ha')} AS sup_sembrada_ha, {_LOCALE('sup_cosechada_ha')} AS sup_cosechada_ha,
    {_LOCALE('produccion_tn')} AS produccion_tn, {_LOCALE('rendimiento_kg_ha')} AS rendimiento_kg_ha,
    {_fold('departamento')} AS f
  FROM crop_records WHERE {_fold('cultivo')} IN {_WANTED}),
by_dept AS (SELECT facts.* EXCLUDE (f), spell.dpto_loc FROM facts JOIN spell USING (f)),
by_loc AS (
  SELECT l.loc_id, l.lat, l.long, l.dpto, l.loc, d.* FROM localities l LEFT JOIN by_dept d ON d.dpto_loc = l.dpto),
base AS (
  SELECT {_trim('dpto')} AS dpto, {_trim('loc')} AS loc, {_harvest_year('campana')} AS anio_cosecha,
    {_slug('cultivo')} AS cultivo_col, sup_sembrada_ha, sup_cosechada_ha, produccion_tn, rendimiento_kg_ha
  FROM by_loc WHERE dpto_loc IS NOT NULL)"""

CROP_YIELDS_BY_DEPARTMENT_SQL = _MATCHED_CTES + "\nSELECT * FROM by_dept"
CROP_YIELDS_BY_LOCALITY_SQL = _MATCHED_CTES + "\nSELECT * FROM by_loc"

YIELD_BY_PROVINCE_SQL = (
    _MATCHED_CTES
    + f"""
SELECT {_trim('cultivo')} AS cultivo, provincia, count(rendimiento_kg_ha) AS registros,
  round_even(avg(rendimiento_kg_ha), 0) AS rend_promedio, round_even(max(rendimiento_kg_ha), 0) AS rend_max
FROM facts WHERE f IN (SELECT f FROM spell) GROUP BY 1, 2"""
)

CROP_STATS_SQL = (
    _MATCHED_CTES
    + """
SELECT dpto, loc, anio_cosecha, cultivo_col, count(*) AS n_registros,
  coalesce(sum(sup_sembrada_ha), 0) AS sup_sembrada_ha, coalesce(sum(sup_cosechada_ha), 0) AS sup_cosechada_ha,
  coalesce(sum(produccion_tn), 0) AS produccion_tn, avg(rendimiento_kg_ha) AS rendimiento_kg_ha,
  min(rendimiento_kg_ha) AS rendimiento_min_kg_ha, max(rendimiento_kg_ha) AS rendimiento_max_kg_ha,
  stddev_samp(rendimiento_kg_ha) AS rendimiento_sd_kg_ha
FROM base GROUP BY dpto, loc, anio_cosecha, cultivo_col"""
)

CROP_TOTALS_SQL = (
    _MATCHED_CTES
    + """
SELECT dpto, loc, anio_cosecha, count(DISTINCT cultivo_col) AS n_cultivos, count(*) AS n_registros_totales,
  coalesce(sum(sup_sembrada_ha), 0) AS sup_sembrada_total_ha, coalesce(sum(sup_cosechada_ha), 0) AS sup_cosechada_total_ha,
  coalesce(sum(produccion_tn), 0) AS produccion_total_tn, avg(rendimiento_kg_ha) AS rendimiento_promedio_kg_ha,
  quantile_cont(rendimiento_kg_ha, 0.5) AS rendimiento_mediana_kg_ha,
  CASE WHEN coalesce(sum(sup_sembrada_ha), 0) > 0 THEN coalesce(sum(sup_cosechada_ha), 0) / sum(sup_sembrada_ha) END
    AS relacion_cosechada_sembrada,
  CASE WHEN coalesce(sum(sup_cosechada_ha), 0) > 0 THEN coalesce(sum(produccion_tn), 0) * 1000 / sum(sup_cosechada_ha) END
    AS productividad_total_kg_ha
FROM base GROUP BY dpto, loc, anio_cosecha"""
)

UNMATCHED_CROP_NAMES_SQL = f"""
SELECT 'crop' AS kind, name FROM (VALUES ('TRIGO TOTAL'), ('MAIZ'), ('GIRASOL'), ('SORGO')) w(name)
WHERE name NOT IN (SELECT {_fold('cultivo')} FROM crop_records)
UNION ALL
SELECT DISTINCT 'department', {_fold('dpto')} FROM localities
WHERE dpto IS NOT NULL AND {_fold('dpto')} NOT IN (SELECT {_fold('departamento')} FROM crop_records)"""

PAYLOAD_QUARANTINE_SQL = """
WITH p AS (SELECT payload_id, kind, body, json_valid(body) AS ok FROM point_payloads),
r AS (
  SELECT payload_id, kind,
    CASE
      WHEN NOT ok THEN 'unparseable'
      WHEN kind = 'power' AND coalesce(json_type(body, '$.properties.parameter'), 'NULL') <> 'OBJECT' THEN 'no_parameter'
      WHEN kind = 'ndvi_dates' AND coalesce(json_type(body, '$.dates'), 'NULL') <> 'ARRAY' THEN 'no_dates'
      WHEN kind = 'ndvi_subset' AND (coalesce(json_type(body, '$.subset'), 'NULL') <> 'ARRAY'
        OR len(list_filter(CAST(json_extract(body, '$.subset[*]') AS JSON[]),
              lambda x: coalesce(json_type(x, '$.data'), 'NULL') <> 'ARRAY' OR json_array_length(x, '$.data') = 0)) > 0)
        THEN 'empty_data'
    END AS reason
  FROM p)
SELECT payload_id, kind, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r"""

STATION_OBSERVATIONS_SQL = """
WITH items AS (
  SELECT fetched_at, unnest(CAST(json_extract(body, '$.results[*]') AS JSON[])) AS it FROM station_pages),
obs AS (
  SELECT fetched_at, coalesce(it->>'station', NULL) AS station, CAST(substr(it->>'date', 1, 10) AS DATE) AS fecha,
    it->>'datatype' AS datatype, TRY_CAST(it->>'value' AS DOUBLE) AS value FROM items),
f AS (SELECT * FROM obs WHERE datatype IN ('PRCP', 'TMAX', 'TMIN', 'TAVG')
        AND fecha BETWEEN DATE '2014-01-01' AND DATE '2024-12-31')
SELECT station, fecha, datatype, arg_max(value, (fetched_at, value)) AS value
FROM f GROUP BY station, fecha, datatype"""

STATION_MONTHLY_SQL = (
    STATION_OBSERVATIONS_SQL.replace("SELECT station, fecha, datatype, arg_max", ", cur AS (SELECT station, fecha, datatype, arg_max", 1)
    + """)
SELECT station, CAST(date_trunc('month', fecha) AS DATE) AS fecha,
  sum(CASE WHEN datatype = 'PRCP' THEN value END) AS prcp_mm, count(CASE WHEN datatype = 'PRCP' THEN value END) AS n_prcp_days,
  avg(CASE WHEN datatype = 'TMAX' THEN value END) AS tmax_mean, avg(CASE WHEN datatype = 'TMIN' THEN value END) AS tmin_mean
FROM cur GROUP BY 1, 2"""
)

RASTER_POINT_SERIES_SQL = """
WITH pts AS (
  SELECT lat, long, arg_min(dpto, loc_id) AS dpto, arg_min(loc, loc_id) AS loc FROM localities GROUP BY lat, long),
spine AS (
  SELECT lat, long, dpto, loc, CAST(unnest(range(DATE '2014-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS fecha
  FROM pts),
hits AS (
  SELECT p.lat, p.long, s.fecha,
    max(CASE WHEN s.vals[CAST(floor((p.long - s.x0) / s.dx) AS INTEGER) + 1] <> -9999
             THEN CAST(s.vals[CAST(floor((p.long - s.x0) / s.dx) AS INTEGER) + 1] AS DOUBLE) END) AS v
  FROM pts p JOIN raster_strips s
    ON p.long >= s.x0 AND p.long < s.x0 + s.dx * len(s.vals)
   AND s.y0 - (s.row + 1) * s.dy < p.lat AND p.lat <= s.y0 - s.row * s.dy
  GROUP BY p.lat, p.long, s.fecha)
SELECT p.fecha, p.lat, p.long, p.dpto, p.loc, h.v AS precipitacion
FROM spine p LEFT JOIN hits h ON h.lat = p.lat AND h.long = p.long AND h.fecha = p.fecha"""


def _nearest_sql(product: str) -> str:
    return f"""
WITH pts AS (
  SELECT lat, long, arg_min(dpto, loc_id) AS dpto, arg_min(loc, loc_id) AS loc FROM localities GROUP BY lat, long),
cells AS (SELECT * FROM grid_cells WHERE product = '{product}' AND variable = 'precip'),
gmax AS (SELECT max(lon) AS g FROM cells),
req AS (SELECT p.*, CASE WHEN (SELECT g FROM gmax) > 180 AND p.long < 0 THEN p.long + 360 ELSE p.long END AS rlon FROM pts p),
lats AS (SELECT DISTINCT lat AS v FROM cells),
lons AS (SELECT DISTINCT lon AS v FROM cells),
snap AS (
  SELECT r.*,
    (SELECT v FROM lats ORDER BY abs(r.lat - v), v DESC LIMIT 1) AS glat,
    (SELECT v FROM lons ORDER BY abs(r.rlon - v), v DESC LIMIT 1) AS glon
  FROM req r)
SELECT CAST(c.time AS DATE) AS fecha, c.value AS v, s.lat AS latitud_solicitada, s.long AS longitud_solicitada,
  s.glat AS latitud_grilla, CASE WHEN (SELECT g FROM gmax) > 180 AND s.glon > 180 THEN s.glon - 360 ELSE s.glon END AS longitud_grilla,
  s.dpto, s.loc
FROM snap s JOIN cells c ON c.lat = s.glat AND c.lon = s.glon"""


GPCC_POINT_SERIES_SQL = f"""
SELECT fecha, v AS precipitacion_mm_mes, latitud_solicitada, longitud_solicitada, latitud_grilla, longitud_grilla,
  'GPCC' AS fuente, dpto, loc FROM ({_nearest_sql('gpcc')})"""

CMAP_POINT_SERIES_SQL = f"""
SELECT fecha, v * dayofmonth(last_day(fecha)) AS precipitacion_mm_mes, v AS precip_mm_dia, latitud_solicitada,
  longitud_solicitada, latitud_grilla, longitud_grilla, 'NOAA' AS fuente, dpto, loc FROM ({_nearest_sql('cmap')})"""

RAIN_FEED_LATEST_SQL = "WITH" + CURRENT_CTE + "\nSELECT * FROM cur"

PAYLOAD_REFETCH_DEDUP_SQL = """
SELECT lat, long, dpto, loc, kind, min(payload_id) AS payload_id, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at, count(*) AS copies
FROM point_payloads GROUP BY lat, long, dpto, loc, kind, body"""


_WEATHER_VARS = ["PRECTOTCORR", "T2M", "T2M_MAX", "T2M_MIN", "RH2M"]


def _weather_value(v: str) -> str:
    x = _decimal(f"json_extract_string(body, '$.properties.parameter.{v}.\"' || k || '\"')")
    return f"CASE WHEN {x} <> -999 THEN {x} END AS {v.lower()}"


WEATHER_POINT_SERIES_SQL = f"""
WITH valid AS (
  SELECT * FROM point_payloads
  WHERE kind = 'power' AND json_valid(body) AND json_type(body, '$.properties.parameter') = 'OBJECT'),
first AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY lat, long ORDER BY payload_id) = 1),
keyed AS (
  SELECT *, unnest(list_distinct(flatten([
    {", ".join(f"coalesce(json_keys(body, '$.properties.parameter.{v}'), [])" for v in _WEATHER_VARS)}]))) AS k
  FROM first)
SELECT strptime(k, '%Y%m')::DATE AS fecha, {", ".join(_weather_value(v) for v in _WEATHER_VARS)},
  lat AS latitud, long AS longitud, dpto, loc
FROM keyed WHERE regexp_full_match(k, '\\d{{4}}(0[1-9]|1[0-2])')"""

_CALENDAR_CTE = """
cal AS (
  SELECT DISTINCT lat, long, TRY_CAST(d->>'calendar_date' AS DATE) AS calendar_date, d->>'modis_date' AS modis_date
  FROM (SELECT lat, long, unnest(CAST(json_extract(body, '$.dates[*]') AS JSON[])) AS d
        FROM point_payloads
        WHERE kind = 'ndvi_dates' AND json_valid(body) AND json_type(body, '$.dates') = 'ARRAY'))"""

NDVI_CALENDAR_SQL = "WITH" + _CALENDAR_CTE + "\nSELECT * FROM cal"

NDVI_REQUEST_BATCHES_SQL = (
    "WITH"
    + _CALENDAR_CTE
    + """,
ranked AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY lat, long ORDER BY calendar_date NULLS LAST, modis_date) - 1) // 10 AS INTEGER)
    AS batch,
    row_number() OVER (PARTITION BY lat, long ORDER BY calendar_date NULLS LAST, modis_date) AS rn FROM cal)
SELECT lat, long, batch, CAST(count(*) AS INTEGER) AS n_dates,
  arg_min(calendar_date, rn) AS first_date, arg_max(calendar_date, rn) AS last_date,
  arg_min(modis_date, rn) AS first_modis_date, arg_max(modis_date, rn) AS last_modis_date
FROM ranked GROUP BY lat, long, batch"""
)

_COMPOSITES_CTE = f"""
sub AS (
  SELECT payload_id, lat, long, dpto, loc, body,
    CASE WHEN NOT json_valid(body) THEN true
         WHEN coalesce(json_type(body, '$.subset'), 'NULL') <> 'ARRAY' THEN true
         ELSE len(list_filter(CAST(json_extract(body, '$.subset[*]') AS JSON[]),
           lambda x: coalesce(json_type(x, '$.data'), 'NULL') <> 'ARRAY' OR json_array_length(x, '$.data') = 0)) > 0
    END AS bad
  FROM point_payloads WHERE kind = 'ndvi_subset'),
good AS (
  SELECT * FROM sub s WHERE NOT bad AND NOT EXISTS (
    SELECT 1 FROM sub b WHERE b.bad AND b.lat IS NOT DISTINCT FROM s.lat AND b.long IS NOT DISTINCT FROM s.long
      AND b.dpto IS NOT DISTINCT FROM s.dpto AND b.loc IS NOT DISTINCT FROM s.loc)),
items AS (
  SELECT payload_id, lat, long, dpto, loc, coalesce({_decimal("json_extract_string(body, '$.scale')")}, 1.0) AS scale,
    json_extract_string(body, '$.header') AS producto, unnest(CAST(json_extract(body, '$.subset[*]') AS JSON[])) AS it
  FROM good),
rows AS (
  SELECT payload_id, lat, long, dpto, loc, TRY_CAST(it->>'calendar_date' AS DATE) AS fecha, it->>'modis_date' AS modis_date,
    TRY_CAST(json_extract_string(it, '$.data[0]') AS INTEGER) AS raw, scale, it->>'tile' AS tile, producto,
    it->>'band' AS banda
  FROM items),
comp AS (
  SELECT fecha, modis_date, CASE WHEN raw <> -3000 THEN raw * scale END AS ndvi, raw AS ndvi_crudo, tile, producto, banda,
    lat, long, dpto, loc
  FROM rows
  QUALIFY row_number() OVER (PARTITION BY lat, long, dpto, loc, fecha, modis_date ORDER BY payload_id) = 1)"""

NDVI_COMPOSITES_SQL = "WITH" + _COMPOSITES_CTE + "\nSELECT * FROM comp"

NDVI_MONTHLY_SQL = (
    "WITH"
    + _COMPOSITES_CTE
    + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS fecha, CAST(year(fecha) AS INTEGER) AS anio,
  CAST(month(fecha) AS INTEGER) AS mes, lat, long, dpto, loc, avg(ndvi) AS ndvi_mensual
FROM comp GROUP BY ALL"""
)

_INDEX_VALUE = "CASE WHEN {v} > -900 THEN {v} END"


def _index_val(token: str) -> str:
    v = _decimal(token)
    return _INDEX_VALUE.format(v=v)


_SEASON_LIST = "['DJF','JFM','FMA','MAM','AMJ','MJJ','JJA','JAS','ASO','SON','OND','NDJ']"

INDEX_VALUES_CTE = f"""
tok AS (
  SELECT l.file, l.line_no, string_split_regex({_trim('l.text')}, '\\s+') AS t, string_split({_trim('l.text')}, ',') AS c,
    k.fuente, k.url, k.layout, k.indice, k.position
  FROM index_lines l JOIN index_catalog k USING (file)),
y12 AS (
  SELECT file, line_no, indice, fuente, url,
    CASE WHEN regexp_full_match(t[1], '\\d{{4}}') THEN make_date(CAST(t[1] AS INTEGER), m, 1) END AS fecha,
    {_index_val('t[m + 1]')} AS valor
  FROM tok, range(1, 13) r(m)
  WHERE layout = 'year12' AND position = 0 AND regexp_full_match(t[1], '\\d{{4}}') AND len(t) >= 13),
ym AS (
  SELECT file, line_no, indice, fuente, url,
    CASE WHEN regexp_full_match(t[2], '\\d{{1,2}}') AND CAST(t[2] AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(CAST(t[1] AS INTEGER), CAST(t[2] AS INTEGER), 1) END AS fecha,
    {_index_val('t[position + 3]')} AS valor
  FROM tok WHERE layout = 'year_month' AND regexp_full_match(t[1], '\\d{{4}}') AND regexp_full_match(t[2], '\\d{{1,2}}')
    AND CAST(t[2] AS INTEGER) BETWEEN 1 AND 12 AND len(t) > position + 2),
se AS (
  SELECT file, line_no, indice, fuente, url,
    CASE WHEN regexp_full_match(t[2], '\\d{{4}}') AND list_position({_SEASON_LIST}, upper(t[1])) IS NOT NULL
         THEN make_date(CAST(t[2] AS INTEGER), list_position({_SEASON_LIST}, upper(t[1])), 1) END AS fecha, {_index_val('t[position + 3]')} AS valor
  FROM tok WHERE layout = 'seasonal' AND list_position({_SEASON_LIST}, upper(t[1])) IS NOT NULL
    AND regexp_full_match(t[2], '\\d{{4}}') AND len(t) > position + 2),
mc AS (
  SELECT file, line_no, indice, fuente, url, CAST(try_strptime({_trim('c[1]')}, '%Y-%m-%d') AS DATE) AS fecha,
    {_index_val('c[2]')} AS valor
  FROM tok WHERE layout = 'mei_csv' AND CAST(try_strptime({_trim('c[1]')}, '%Y-%m-%d') AS DATE) IS NOT NULL),
vals AS (SELECT * FROM y12 UNION ALL SELECT * FROM ym UNION ALL SELECT * FROM se UNION ALL SELECT * FROM mc),
period AS (SELECT * FROM vals WHERE fecha BETWEEN DATE '2014-01-01' AND DATE '2024-12-31')"""

CLIMATE_INDICES_LONG_SQL = "WITH" + INDEX_VALUES_CTE + "\nSELECT fecha, indice, valor, fuente, url FROM period"

_SERIES = [
    "zwnd200", "wpac850", "cpac850", "epac850", "soi", "z500t", "qbo_u30", "qbo_u50", "darwin_slp", "tahiti_slp",
    "olr_equatorial", "nino12_sst", "nino12_anom", "nino3_sst", "nino3_anom", "nino4_sst", "nino4_anom", "nino34_sst",
    "nino34_anom", "rnino12", "rnino3", "rnino4", "rnino34", "oisst_nino12_sst", "oisst_nino12_anom", "oisst_nino3_sst",
    "oisst_nino3_anom", "oisst_nino4_sst", "oisst_nino4_anom", "oisst_nino34_sst", "oisst_nino34_anom", "atl_natl_sst",
    "atl_natl_anom", "atl_satl_sst", "atl_satl_anom", "atl_trop_sst", "atl_trop_anom", "cpolr", "rnino34_anom",
    "oni_total", "oni_anom", "nino34_3m_anom", "roni_anom", "MEI_v2",
]

CLIMATE_INDICES_WIDE_SQL = (
    "WITH"
    + INDEX_VALUES_CTE
    + "\nSELECT fecha, "
    + ", ".join(f"avg(CASE WHEN indice = '{n}' THEN valor END) AS \"{n}\"" for n in _SERIES)
    + "\nFROM period GROUP BY fecha"
)

CLIMATE_INDICES_WIDE_FIRST_SQL = (
    "WITH"
    + INDEX_VALUES_CTE
    + "\nSELECT fecha, "
    + ", ".join(f"arg_min(CASE WHEN indice = '{n}' THEN valor END, CASE WHEN indice = '{n}' THEN line_no END) AS \"{n}\""
                for n in _SERIES)
    + "\nFROM period WHERE valor IS NOT NULL GROUP BY fecha"
)

INDEX_SERIES_COVERAGE_SQL = (
    "WITH"
    + INDEX_VALUES_CTE
    + """,
per_month AS (SELECT indice, fecha, count(*) AS n, count(*) - count(valor) AS nulls FROM vals GROUP BY indice, fecha),
per_series AS (
  SELECT indice, min(fecha) AS first_fecha, max(fecha) AS last_fecha, sum(n) AS n_rows, sum(nulls) AS n_null,
    count(*) FILTER (WHERE n > 1) AS n_repeated_months
  FROM per_month GROUP BY indice)
SELECT c.indice, first_fecha, last_fecha, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
  CAST(coalesce(n_null, 0) AS BIGINT) AS n_null, CAST(coalesce(n_repeated_months, 0) AS BIGINT) AS n_repeated_months
FROM (SELECT DISTINCT indice FROM index_catalog) c LEFT JOIN per_series USING (indice)"""
)

_METRICS = [
    "n_registros", "sup_sembrada_ha", "sup_cosechada_ha", "produccion_tn", "rendimiento_kg_ha",
    "rendimiento_min_kg_ha", "rendimiento_max_kg_ha", "rendimiento_sd_kg_ha",
]
_CROPS = ["trigo_total", "maiz", "girasol", "sorgo"]

CROP_FEATURES_SQL = (
    CROP_STATS_SQL.replace("\nSELECT dpto, loc, anio_cosecha, cultivo_col, count(*)", ",\nstats AS (\nSELECT dpto, loc, anio_cosecha, cultivo_col, count(*)", 1)
    + "),\ntotals AS ("
    + CROP_TOTALS_SQL[CROP_TOTALS_SQL.index("\nSELECT dpto, loc, anio_cosecha, count(DISTINCT"):]
    + "),\nspread AS (SELECT dpto, loc, anio_cosecha, "
    + ", ".join(f"max(CASE WHEN cultivo_col = '{c}' THEN {m} END) AS {m}_{c}" for m in _METRICS for c in _CROPS)
    + "\nFROM stats GROUP BY dpto, loc, anio_cosecha)\n"
    + "SELECT coalesce(s.dpto, t.dpto) AS dpto, coalesce(s.loc, t.loc) AS loc, coalesce(s.anio_cosecha, t.anio_cosecha) AS anio_cosecha, "
    + ", ".join(f"s.{m}_{c}" for m in _METRICS for c in _CROPS)
    + ", t.* EXCLUDE (dpto, loc, anio_cosecha)\nFROM spread s FULL JOIN totals t ON s.dpto IS NOT DISTINCT FROM t.dpto "
    + "AND s.loc IS NOT DISTINCT FROM t.loc AND s.anio_cosecha IS NOT DISTINCT FROM t.anio_cosecha"
)

SEASONAL_SUMMARY_ROWS_SQL = (
    "WITH s AS ("
    + SEASONAL_SUMMARY_SQL
    + """),
s2 AS (
  SELECT 'N' AS estadistico, n_puntos_validos::DOUBLE AS v FROM s UNION ALL SELECT 'PROM', promedio_mm FROM s
  UNION ALL SELECT 'MAX', maximo_mm FROM s UNION ALL SELECT 'MIN', minimo_mm FROM s
  UNION ALL SELECT 'CV%', coef_variacion_pct FROM s)
SELECT estadistico, CASE WHEN v IS NULL THEN 'NA' ELSE printf('%.2f', v) END AS valor FROM s2"""
)

QUERIES = {
    "rain_panel": RAIN_PANEL_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "panel_stage_counts": PANEL_STAGE_COUNTS_SQL,
    "panel_profile": PANEL_PROFILE_SQL,
    "repaired_coordinates": REPAIRED_COORDINATES_SQL,
    "seasonal_totals": SEASONAL_TOTALS_SQL,
    "seasonal_summary": SEASONAL_SUMMARY_SQL,
    "seasonal_report": SEASONAL_REPORT_SQL,
    "seasonal_series": SEASONAL_SERIES_SQL,
    "seasonal_year_list": SEASONAL_YEAR_LIST_SQL,
    "monthly_rain_anomaly": MONTHLY_RAIN_ANOMALY_SQL,
    "source_bias_by_department": SOURCE_BIAS_BY_DEPARTMENT_SQL,
    "annual_rain_trend": ANNUAL_RAIN_TREND_SQL,
    "rain_delivery_audit": RAIN_DELIVERY_AUDIT_SQL,
    "rain_feed_latest": RAIN_FEED_LATEST_SQL,
    "payload_refetch_dedup": PAYLOAD_REFETCH_DEDUP_SQL,
    "seasonal_summary_rows": SEASONAL_SUMMARY_ROWS_SQL,
}
