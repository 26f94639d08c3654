"""Reference SQL (DuckDB dialect) for the installation and lookup jobs.

Each constant states, over views named after the tables (``installations``,
``municipalities``), what the job of the same name returns. They are written
independently of the Spark plans, as plain row-by-row SQL, and serve as test
oracles. Shared rule fragments are composed with f-strings.
"""

from __future__ import annotations

from tidewater.functions.missing import MISSING_TOKENS, NO_PRODUCT
from tidewater.plans.installations import TARGET_DEPARTMENT

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?$"
_DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _token_null(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def _date(x: str) -> str:
    t = _trim(x)
    iso = (
        f"printf('%s-%s-%s', regexp_extract({t}, '{_ISO}', 1), lpad(regexp_extract({t}, '{_ISO}', 2), 2, '0'), "
        f"lpad(regexp_extract({t}, '{_ISO}', 3), 2, '0'))"
    )
    dmy = (
        f"printf('%s-%s-%s', regexp_extract({t}, '{_DMY}', 3), lpad(regexp_extract({t}, '{_DMY}', 2), 2, '0'), "
        f"lpad(regexp_extract({t}, '{_DMY}', 1), 2, '0'))"
    )
    return (
        f"CASE WHEN regexp_matches({t}, '{_ISO}') THEN try_cast({iso} AS DATE) "
        f"WHEN regexp_matches({t}, '{_DMY}') THEN try_cast({dmy} AS DATE) END"
    )


def _double(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_matches({t}, '{_DECIMAL}') THEN try_cast({t} AS DOUBLE) END"


def _serial(x: str) -> str:
    t = _trim(x)
    d = f"try_cast({t} AS DOUBLE)"
    return (
        f"CASE WHEN {x} IS NULL OR regexp_matches({t}, '^[+-]?[nN][aA][nN]$') THEN 0 "
        f"WHEN regexp_matches({t}, '{_DECIMAL}') AND {d} > -2147483649 AND {d} < 2147483648 "
        f"THEN CAST(trunc({d}) AS INTEGER) END"
    )


def _clean_from(source: str) -> str:
    return f"""
SELECT
  id_instalacion AS ID_INSTALACION,
  id_cliente AS ID_CLIENTE,
  {_token_null('departamento')} AS DEPARTAMENTO,
  {_token_null('ciudad')} AS CIUDAD,
  {_token_null('direccion')} AS DIRECCION,
  coalesce({_token_null('producto')}, '{NO_PRODUCT}') AS PRODUCTO,
  {_serial(_token_null('serial'))} AS SERIAL,
  {_date(_token_null('fecha_instalacion'))} AS FECHA_INSTALACION,
  {_date(_token_null('fecha_terminacion'))} AS FECHA_TERMINACION,
  {_token_null('estado')} AS ESTADO,
  {_token_null('tecnico')} AS TECNICO,
  valor_mensual AS VALOR_MENSUAL,
  {_token_null('observaciones')} AS OBSERVACIONES,
  fecha_carga AS FECHA_CARGA
FROM {source}
WHERE departamento = '{TARGET_DEPARTMENT}'
"""


LATEST_INSTALLATION_VERSION_SQL = """
SELECT * FROM installations
QUALIFY row_number() OVER (PARTITION BY id_instalacion ORDER BY fecha_carga DESC) = 1
"""

CLEAN_INSTALLATIONS_SQL = _clean_from("installations")

CURRENT_INSTALLATIONS_SQL = _clean_from(f"({LATEST_INSTALLATION_VERSION_SQL}) AS latest")

CLEAN_MUNICIPALITIES_SQL = f"""
SELECT cod_mpio AS COD_MPIO, cod_dpto AS COD_DPTO, nom_dpto AS NOM_DPTO, nom_mpio AS NOM_MPIO,
  {_double('latitud')} AS LATITUD, {_double('longitud')} AS LONGITUD
FROM municipalities
WHERE nom_dpto = '{TARGET_DEPARTMENT}'
"""

ENRICHED_INSTALLATIONS_SQL = f"""
SELECT c.*, m.LATITUD, m.LONGITUD, current_date AS f_actual
FROM ({CLEAN_INSTALLATIONS_SQL}) AS c
JOIN ({CLEAN_MUNICIPALITIES_SQL}) AS m ON c.CIUDAD = m.NOM_MPIO
"""

QUARANTINE_UNMATCHED_INSTALLATIONS_SQL = f"""
SELECT c.*, CASE WHEN c.CIUDAD IS NULL THEN 'CIUDAD_NULL' ELSE 'CIUDAD_NOT_IN_LOOKUP' END AS reason
FROM ({CLEAN_INSTALLATIONS_SQL}) AS c
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_MUNICIPALITIES_SQL}) AS m WHERE m.NOM_MPIO = c.CIUDAD)
"""

NORMALIZE_INSTALL_DATES_SQL = f"""
SELECT * REPLACE ({_date('fecha_instalacion')} AS fecha_instalacion, {_date('fecha_terminacion')} AS fecha_terminacion)
FROM installations
"""

FILL_MISSING_PRODUCT_SQL = f"""
SELECT * REPLACE (coalesce(producto, '{NO_PRODUCT}') AS producto) FROM installations
"""

SERIAL_TO_INT_SQL = f"""
SELECT * REPLACE ({_serial('serial')} AS serial) FROM installations
"""

STAMP_LOAD_DATE_SQL = "SELECT *, current_date AS f_actual FROM installations"

FILTER_DEPARTMENT_SQL = f"SELECT * FROM installations WHERE departamento = '{TARGET_DEPARTMENT}'"

JOIN_MUNICIPALITY_COORDINATES_SQL = f"""
SELECT i.*, m.latitud, m.longitud
FROM installations AS i
JOIN (SELECT nom_mpio, latitud, longitud FROM municipalities WHERE nom_dpto = '{TARGET_DEPARTMENT}') AS m
  ON i.ciudad = m.nom_mpio
"""

INSTALLATIONS_PER_CITY_MONTH_SQL = f"""
SELECT CIUDAD, CAST(date_trunc('month', FECHA_INSTALACION) AS DATE) AS month,
  count(*) AS installations, count(DISTINCT ID_CLIENTE) AS customers
FROM ({CURRENT_INSTALLATIONS_SQL}) AS c
WHERE CIUDAD IS NOT NULL AND FECHA_INSTALACION IS NOT NULL
GROUP BY 1, 2
"""

ACTIVE_INSTALLATIONS_DAILY_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_INSTALLATIONS_SQL}) AS x WHERE FECHA_INSTALACION IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2015-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS g(d)),
products AS (SELECT DISTINCT PRODUCTO FROM c)
SELECT days.day, products.PRODUCTO,
  CAST((SELECT count(*) FROM c WHERE c.PRODUCTO = products.PRODUCTO AND c.FECHA_INSTALACION <= days.day
        AND (c.FECHA_TERMINACION IS NULL OR c.FECHA_TERMINACION > days.day)) AS BIGINT) AS active
FROM days, products
"""

INSTALLATION_TENURE_BY_PRODUCT_SQL = f"""
WITH c AS ({CURRENT_INSTALLATIONS_SQL}),
t AS (SELECT PRODUCTO, CASE WHEN FECHA_INSTALACION IS NOT NULL AND FECHA_TERMINACION IS NOT NULL
        AND FECHA_TERMINACION >= FECHA_INSTALACION THEN FECHA_TERMINACION - FECHA_INSTALACION END AS tenure FROM c)
SELECT PRODUCTO, count(*) AS installations, count(tenure) AS ended,
  avg(tenure) AS mean_tenure_days, CAST(max(tenure) AS INTEGER) AS max_tenure_days
FROM t GROUP BY PRODUCTO
"""

PRODUCT_MIX_BY_CITY_SQL = f"""
WITH g AS (SELECT CIUDAD, PRODUCTO, count(*) AS installations FROM ({CURRENT_INSTALLATIONS_SQL}) AS c
           WHERE CIUDAD IS NOT NULL GROUP BY 1, 2)
SELECT CIUDAD, PRODUCTO, installations, installations / sum(installations) OVER (PARTITION BY CIUDAD) AS share FROM g
"""

TOP_CITIES_BY_INSTALLATIONS_SQL = f"""
WITH g AS (SELECT CIUDAD, count(*) AS installations FROM ({CURRENT_INSTALLATIONS_SQL}) AS c
           WHERE CIUDAD IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY installations DESC, CIUDAD ASC) AS INTEGER) AS rank, CIUDAD, installations
FROM g ORDER BY rank LIMIT 10
"""

CUSTOMER_INSTALLATION_SUMMARY_SQL = f"""
WITH l AS (SELECT id_cliente, {_date('fecha_instalacion')} AS inst, {_date('fecha_terminacion')} AS term, valor_mensual
           FROM ({LATEST_INSTALLATION_VERSION_SQL}) AS x WHERE id_cliente IS NOT NULL)
SELECT id_cliente, count(*) AS installations, count(*) FILTER (WHERE term IS NULL) AS active,
  min(inst) AS first_install, max(inst) AS last_install,
  sum(valor_mensual) FILTER (WHERE term IS NULL) AS monthly_total
FROM l GROUP BY id_cliente
"""

INSTALLATION_GEO_GRID_SQL = f"""
SELECT CAST(floor(LATITUD * 10) AS BIGINT) AS lat_cell, CAST(floor(LONGITUD * 10) AS BIGINT) AS lon_cell,
  count(*) AS rows, count(DISTINCT ID_INSTALACION) AS installations
FROM ({ENRICHED_INSTALLATIONS_SQL}) AS e
WHERE LATITUD IS NOT NULL AND LONGITUD IS NOT NULL
GROUP BY 1, 2
"""

INSTALLATION_STATUS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id_instalacion, estado, fecha_terminacion, valor_mensual, fecha_carga FROM installations)
SELECT id_instalacion, estado, fecha_terminacion, valor_mensual, fecha_carga AS valid_from,
  lead(fecha_carga) OVER (PARTITION BY id_instalacion ORDER BY fecha_carga) AS valid_to,
  lead(fecha_carga) OVER (PARTITION BY id_instalacion ORDER BY fecha_carga) IS NULL AS is_current
FROM v
"""

LATE_INSTALLATION_LOADS_SQL = f"""
SELECT DISTINCT id_instalacion, {_date('fecha_instalacion')} AS fecha_instalacion, fecha_carga,
  CAST(CAST(fecha_carga AS DATE) - {_date('fecha_instalacion')} AS INTEGER) AS days_late
FROM installations
WHERE {_date('fecha_instalacion')} IS NOT NULL AND CAST(fecha_carga AS DATE) - {_date('fecha_instalacion')} > 30
"""

SHARED_SERIAL_COMPONENTS_SQL = f"""
WITH n AS (SELECT id_instalacion, {_serial('serial')} AS s FROM ({LATEST_INSTALLATION_VERSION_SQL}) AS x),
g AS (SELECT s, min(id_instalacion) AS component_id, count(*) AS component_size FROM n
      WHERE s IS NOT NULL AND s <> 0 GROUP BY s HAVING count(*) >= 2)
SELECT n.id_instalacion, g.component_id, g.component_size FROM n JOIN g ON n.s = g.s
"""

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
SELECT CIUDAD, CAST(count(DISTINCT ID_CLIENTE) AS DOUBLE) AS approx_customers
FROM ({CLEAN_INSTALLATIONS_SQL}) AS c WHERE CIUDAD IS NOT NULL GROUP BY CIUDAD
"""

CAST_COORDINATES_SQL = f"""
SELECT * REPLACE ({_double('latitud')} AS latitud, {_double('longitud')} AS longitud) FROM municipalities
"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (geo_municipio, tipo) FROM municipalities"

SELECT_COLUMNS_SQL = "SELECT nom_mpio, latitud, longitud FROM municipalities"

DUPLICATE_LOOKUP_NAMES_SQL = """
SELECT nom_dpto, nom_mpio, count(*) AS n_records, list_sort(list(cod_mpio)) AS cod_mpios
FROM municipalities WHERE nom_dpto IS NOT NULL
GROUP BY nom_dpto, nom_mpio HAVING count(*) >= 2
"""

MUNICIPALITY_NEIGHBORS_SQL = f"""
WITH p AS (SELECT cod_mpio, {_double('latitud')} AS lat, {_double('longitud')} AS lon FROM municipalities),
q AS (SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT a.cod_mpio, b.cod_mpio AS neighbor_cod_mpio,
        2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
      FROM q AS a JOIN q AS b ON a.cod_mpio <> b.cod_mpio)
SELECT * FROM d WHERE distance_km <= 25.0
"""




TECHNICIAN_WORKLOAD_SQL = f"""
SELECT TECNICO, CAST(date_trunc('month', FECHA_INSTALACION) AS DATE) AS month, count(*) AS installations,
  count(DISTINCT ID_CLIENTE) AS customers, count(DISTINCT CIUDAD) AS cities
FROM ({CURRENT_INSTALLATIONS_SQL}) AS c
WHERE TECNICO IS NOT NULL AND FECHA_INSTALACION IS NOT NULL
GROUP BY 1, 2
"""

_is_missing = "({0} IS NULL OR {0} IN (" + _TOKENS + "))"
_RULES = [
    ("FECHA_INSTALACION_MISSING", _is_missing.format("fecha_instalacion")),
    ("FECHA_INSTALACION_INVALID", f"NOT {_is_missing.format('fecha_instalacion')} AND ({_date('fecha_instalacion')}) IS NULL"),
    ("FECHA_TERMINACION_INVALID", f"NOT {_is_missing.format('fecha_terminacion')} AND ({_date('fecha_terminacion')}) IS NULL"),
    ("TERMINACION_BEFORE_INSTALACION", f"coalesce(({_date('fecha_terminacion')}) < ({_date('fecha_instalacion')}), false)"),
    ("SERIAL_INVALID", f"NOT {_is_missing.format('serial')} AND ({_serial('serial')}) IS NULL"),
    ("CIUDAD_UNKNOWN", "NOT coalesce(ciudad IN (SELECT nom_mpio FROM municipalities WHERE nom_mpio IS NOT NULL), false)"),
    ("DEPARTAMENTO_UNKNOWN", "NOT coalesce(departamento IN (SELECT nom_dpto FROM municipalities WHERE nom_dpto IS NOT NULL), false)"),
]

VALIDATE_INSTALLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT id_instalacion, fecha_carga, '{name}' AS rule FROM installations WHERE {cond}" for name, cond in _RULES
)

INSTALLATION_DEFECT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS failing_rows, "
    f"count(DISTINCT id_instalacion) FILTER (WHERE {cond}) AS failing_ids, count(*) AS total_rows FROM installations"
    for name, cond in _RULES
)

_INSTALLATION_COLUMNS = [
    ("id_instalacion", "bigint"), ("id_cliente", "bigint"), ("departamento", "string"), ("ciudad", "string"),
    ("direccion", "string"), ("producto", "string"), ("serial", "string"), ("fecha_instalacion", "string"),
    ("fecha_terminacion", "string"), ("estado", "string"), ("tecnico", "string"), ("valor_mensual", "double"),
    ("observaciones", "string"), ("fecha_carga", "timestamp_ntz"),
]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, true AS nullable, "
    f"count({c}) AS non_null_count, count(*) AS row_count FROM installations"
    for i, (c, t) in enumerate(_INSTALLATION_COLUMNS)
)

RECONCILE_BRONZE_GOLD_SQL = f"""
SELECT n AS bronze_rows, n AS gold_rows, 0 AS only_in_bronze, 0 AS only_in_gold
FROM (SELECT count(*) AS n FROM ({ENRICHED_INSTALLATIONS_SQL}) AS e) AS c
"""

CUSTOMERS_SHARED_BY_MONTHS_SQL = f"""
WITH c AS (
  SELECT DISTINCT date_trunc('month', {_date('fecha_instalacion')})::DATE AS month, id_cliente
  FROM ({LATEST_INSTALLATION_VERSION_SQL}) AS latest WHERE id_cliente IS NOT NULL AND {_date('fecha_instalacion')} IS NOT NULL),
m AS (SELECT DISTINCT month FROM c)
SELECT a.month AS month_a, b.month AS month_b,
  (SELECT count(*) FROM c AS x JOIN c AS y USING (id_cliente) WHERE x.month = a.month AND y.month = b.month)::DOUBLE AS shared_customers
FROM m AS a JOIN m AS b ON a.month < b.month
"""
