WITH calls AS (SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(document, '[+-]?[0-9]+') THEN TRY_CAST(document AS BIGINT) END AS cod_luna, CAST("date" AS DATE) AS fecha_gestion, "date" AS timestamp_gestion, 'BOT' AS canal_origen,
    'VOICEBOT' AS nombre_agente_original, 'VOICEBOT' AS operador_final, management AS management_original,
    sub_management AS sub_management_original, compromiso AS compromiso_original,
    CASE WHEN coalesce(compromiso, '') <> '' THEN 'COMPROMISO' WHEN coalesce(management, '') <> '' THEN 'CONTACTO' ELSE 'GESTION' END AS grupo_respuesta,
    coalesce(management, 'SIN_MANAGEMENT') AS nivel_1, coalesce(sub_management, 'SIN_SUB_MANAGEMENT') AS nivel_2,
    coalesce(compromiso, '') <> '' AS es_compromiso, TRY_CAST(compromiso AS DOUBLE) AS monto_compromiso,
    CAST(fecha_compromiso AS DATE) AS fecha_compromiso, coalesce(management, '') <> '' AS es_contacto_efectivo, weight AS weight_original
  FROM gestiones_bot
  UNION ALL
  SELECT CASE WHEN regexp_full_match(document, '[+-]?[0-9]+') THEN TRY_CAST(document AS BIGINT) END, CAST("date" AS DATE), "date", 'HUMANO', nombre_agente, coalesce(nombre_agente, 'AGENTE_HUMANO'),
    management, sub_management, n3,
    CASE WHEN coalesce(monto_compromiso > 0, false) THEN 'COMPROMISO' WHEN coalesce(management, '') <> '' THEN 'CONTACTO' ELSE 'GESTION' END,
    coalesce(management, 'SIN_MANAGEMENT'), coalesce(sub_management, 'SIN_SUB_MANAGEMENT'),
    coalesce(monto_compromiso > 0, false), monto_compromiso, fecha_compromiso, coalesce(management, '') <> '', weight
  FROM gestiones_humanas
) WHERE cod_luna IS NOT NULL),
asg_raw AS (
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
),
opened AS (SELECT * FROM asg_batches WHERE fecha_asignacion <= DATE '2025-06-30'),
windows AS (
  SELECT archivo, fecha_asignacion, least(max(coalesce(fecha_cierre, DATE '9999-12-31')), DATE '2025-06-30') AS fin
  FROM opened o WHERE fecha_asignacion = (SELECT min(fecha_asignacion) FROM opened x WHERE x.archivo = o.archivo)
  GROUP BY archivo, fecha_asignacion
),
pairs AS (SELECT DISTINCT o.cod_luna, o.archivo, o.tipo_cartera, w.fecha_asignacion, w.fin FROM opened o JOIN windows w USING (archivo)),
tries AS (
  SELECT p.cod_luna, p.archivo, p.tipo_cartera, c.timestamp_gestion, c.canal_origen, bool_or(c.es_compromiso) AS promesa
  FROM pairs p JOIN calls c ON CAST(c.cod_luna AS VARCHAR) = p.cod_luna AND c.fecha_gestion BETWEEN p.fecha_asignacion AND p.fin
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER w AS intento, coalesce(bool_or(promesa) OVER (PARTITION BY cod_luna, archivo ORDER BY timestamp_gestion, canal_origen
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS antes
  FROM tries WINDOW w AS (PARTITION BY cod_luna, archivo ORDER BY timestamp_gestion, canal_origen)
), counts AS (
  SELECT tipo_cartera, intento, count(*) AS en_riesgo, count(*) FILTER (promesa) AS compromisos FROM numbered WHERE NOT antes GROUP BY ALL
)
SELECT tipo_cartera, intento, en_riesgo, compromisos, compromisos / en_riesgo AS tasa,
  1 - product(1 - compromisos / en_riesgo) OVER (PARTITION BY tipo_cartera ORDER BY intento) AS acumulado
FROM counts
