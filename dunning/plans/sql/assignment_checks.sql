WITH asg_raw AS (
  SELECT a.*, c.ARCHIVO AS campana, c.FECHA_ASIGNACION AS fecha_proceso, c.FECHA_CIERRE AS cal_cierre, c.FECHA_TRANDEUDA AS cal_trandeuda
  FROM asignaciones a JOIN calendario c ON a.archivo = c.ARCHIVO || '.txt'
  WHERE a.cod_luna IS NOT NULL AND a.cuenta IS NOT NULL
), asg_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fecha_proceso, cod_luna, cuenta, campana ORDER BY
    creado_el DESC NULLS LAST, cliente DESC NULLS LAST, telefono DESC NULLS LAST, negocio DESC NULLS LAST,
    tramo_gestion DESC NULLS LAST, zona DESC NULLS LAST, min_vto DESC NULLS LAST, fraccionamiento DESC NULLS LAST,
    cal_cierre DESC NULLS LAST, cal_trandeuda DESC NULLS LAST) AS rn FROM asg_raw) WHERE rn = 1
), asg_batches AS (
  SELECT CAST(cod_luna AS VARCHAR) AS cod_luna, CAST(cuenta AS VARCHAR) AS cod_cuenta, campana AS archivo, cliente, telefono,
    coalesce(negocio, 'SIN_SERVICIO') AS servicio, coalesce(tramo_gestion, 'SIN_SEGMENTO') AS segmento_gestion,
    coalesce(zona, 'SIN_ZONA') AS zona_geografica, coalesce(min_vto, DATE '1900-01-01') AS fecha_vencimiento,
    fecha_proceso AS fecha_asignacion, cal_cierre AS fecha_cierre, cal_trandeuda AS fecha_trandeuda,
    CASE WHEN min_vto IS NULL THEN 'SIN_VENCIMIENTO' WHEN min_vto <= fecha_proceso THEN 'VENCIDO'
      WHEN min_vto <= fecha_proceso + 30 THEN 'POR_VENCER_30D' WHEN min_vto <= fecha_proceso + 60 THEN 'POR_VENCER_60D'
      WHEN min_vto <= fecha_proceso + 90 THEN 'POR_VENCER_90D' ELSE 'VIGENTE_MAS_90D' END AS categoria_vencimiento,
    CASE WHEN contains(upper(campana), 'TEMPRANA') THEN 'TEMPRANA' WHEN contains(upper(campana), 'CF_ANN') THEN 'CUOTA_FRACCIONAMIENTO'
      WHEN contains(upper(campana), 'AN') THEN 'ALTAS_NUEVAS' ELSE 'OTRAS' END AS tipo_cartera,
    CASE WHEN tramo_gestion = 'AL VCTO' THEN 0.15::DOUBLE WHEN tramo_gestion = 'ENTRE 4 Y 15D' THEN 0.25::DOUBLE ELSE 0.20::DOUBLE END AS objetivo_recupero,
    CASE WHEN fraccionamiento = 'SI' THEN 'FRACCIONADO' ELSE 'NORMAL' END AS tipo_fraccionamiento,
    CAST(row_number() OVER (PARTITION BY fecha_proceso, cod_luna, campana ORDER BY creado_el NULLS FIRST, CAST(cuenta AS VARCHAR)) AS BIGINT) AS flag_cliente_unico,
    'ACTIVO' AS estado_cartera, fecha_proceso, creado_el
  FROM asg_latest
)
, b AS (SELECT * FROM asg_batches WHERE fecha_proceso = DATE '2025-06-07')
SELECT 'TEST_UNIQUE_KEYS' AS test_name, CAST(NULL AS VARCHAR) AS campo, CAST(n AS BIGINT) AS violaciones, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS resultado
FROM (SELECT count(*) AS n FROM (SELECT cod_luna, cod_cuenta, archivo FROM b GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'TEST_OBJETIVO_RANGO', NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE NOT objetivo_recupero BETWEEN 0 AND 1) AS n FROM b)
UNION ALL SELECT 'TEST_CATEGORIA_VENCIMIENTO', NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE categoria_vencimiento NOT IN
  ('SIN_VENCIMIENTO', 'VENCIDO', 'POR_VENCER_30D', 'POR_VENCER_60D', 'POR_VENCER_90D', 'VIGENTE_MAS_90D')) AS n FROM b)
UNION ALL SELECT 'TEST_JOIN_CALENDARIO', NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE fecha_asignacion IS NULL) AS n FROM b)
UNION ALL SELECT 'TEST_NOT_NULL', campo, n, 'FAIL' FROM (
  SELECT 'cod_luna' AS campo, count(*) FILTER (WHERE cod_luna IS NULL) AS n FROM b
  UNION ALL SELECT 'servicio', count(*) FILTER (WHERE servicio IS NULL) FROM b
  UNION ALL SELECT 'segmento_gestion', count(*) FILTER (WHERE segmento_gestion IS NULL) FROM b) WHERE n > 0
