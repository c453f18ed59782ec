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
asg_all AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cod_luna, cod_cuenta, archivo ORDER BY fecha_proceso) AS rn
  FROM asg_batches ) WHERE rn = 1
),
deu_raw AS (
  SELECT *, CAST(creado_el AS DATE) AS fecha_proceso,
    CASE WHEN regexp_matches(archivo, 'TRAN_DEUDA_[0-9]{4}') THEN
      TRY_CAST(CAST(year(creado_el) AS VARCHAR) || '-' || substr(regexp_extract(archivo, 'TRAN_DEUDA_([0-9]{4})', 1), 3, 2) || '-'
        || substr(regexp_extract(archivo, 'TRAN_DEUDA_([0-9]{4})', 1), 1, 2) AS DATE)
    ELSE CAST(creado_el AS DATE) END AS fecha_deuda
  FROM deudas WHERE archivo IS NOT NULL AND creado_el IS NOT NULL
), deu_dated AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY fecha_proceso, cod_cuenta, nro_documento, archivo, fecha_deuda
    ORDER BY creado_el DESC, monto_exigible DESC NULLS LAST) AS rn FROM deu_raw WHERE fecha_deuda IS NOT NULL) WHERE rn = 1
),
calls_r AS (SELECT * FROM calls WHERE fecha_gestion >= DATE '2025-06-07' AND fecha_gestion <= DATE '2025-06-07'),
cc AS (SELECT k.*, coalesce(c.ARCHIVO, 'SIN_CARTERA') AS archivo_cartera FROM calls_r k LEFT JOIN calendario c ON c.FECHA_ASIGNACION = k.fecha_gestion),
seq AS (SELECT *, CAST(row_number() OVER (PARTITION BY cod_luna, fecha_gestion, canal_origen ORDER BY timestamp_gestion NULLS FIRST,
    archivo_cartera NULLS FIRST, weight_original NULLS FIRST, management_original NULLS FIRST, sub_management_original NULLS FIRST,
    compromiso_original NULLS FIRST, nombre_agente_original NULLS FIRST, monto_compromiso NULLS FIRST, fecha_compromiso NULLS FIRST) AS BIGINT) AS secuencia_gestion
  FROM cc),
pick AS (
  SELECT * EXCLUDE (rn) FROM (SELECT k.cod_luna, k.fecha_gestion, k.archivo_cartera, a.archivo AS a_archivo, a.tipo_cartera AS a_tipo,
    a.fecha_vencimiento AS a_venc, a.categoria_vencimiento AS a_cat, a.segmento_gestion AS a_seg, a.zona_geografica AS a_zona,
    row_number() OVER (PARTITION BY k.cod_luna, k.fecha_gestion, k.archivo_cartera ORDER BY (a.archivo <> k.archivo_cartera), a.archivo, a.cod_cuenta,
      a.tipo_cartera, a.fecha_vencimiento, a.categoria_vencimiento, a.segmento_gestion, a.zona_geografica) AS rn
    FROM (SELECT DISTINCT cod_luna, fecha_gestion, archivo_cartera FROM seq) k
    JOIN asg_all a ON a.cod_luna = CAST(k.cod_luna AS VARCHAR) AND a.fecha_asignacion = k.fecha_gestion) WHERE rn = 1
),
owing AS (SELECT DISTINCT cod_cuenta, fecha_deuda FROM deu_dated WHERE CAST(creado_el AS DATE) <= fecha_deuda),
ctx AS (
  SELECT s.*, p.a_archivo IS NOT NULL AS tiene_asignacion, coalesce(p.a_tipo, 'OTRAS') AS tipo_cartera,
    p.a_venc AS fecha_vencimiento_cliente, coalesce(p.a_cat, 'SIN_VENCIMIENTO') AS categoria_vencimiento,
    coalesce(p.a_seg, 'SIN_SEGMENTO') AS segmento_gestion, coalesce(p.a_zona, 'SIN_ZONA') AS zona_geografica,
    coalesce('CICLICA_' || lpad(CAST(day(p.a_venc) AS VARCHAR), 2, '0'), 'SIN_CICLICA') AS ciclica_vencimiento,
    o.cod_cuenta IS NOT NULL AS tiene_deuda
  FROM seq s LEFT JOIN pick p ON p.cod_luna = s.cod_luna AND p.fecha_gestion = s.fecha_gestion AND p.archivo_cartera = s.archivo_cartera
  LEFT JOIN owing o ON o.cod_cuenta = CAST(s.cod_luna AS VARCHAR) AND o.fecha_deuda = s.fecha_gestion
),
ctx2 AS (
  SELECT *, tiene_asignacion OR tiene_deuda AS es_gestion_medible,
    CASE WHEN tiene_asignacion AND tiene_deuda THEN 'ASIGNACION_Y_DEUDA' WHEN tiene_asignacion THEN 'SOLO_ASIGNACION'
      WHEN tiene_deuda THEN 'SOLO_DEUDA' ELSE 'NO_MEDIBLE' END AS tipo_medibilidad
  FROM ctx
),
scored AS (
  SELECT *, coalesce(timestamp_gestion = min(timestamp_gestion) OVER (PARTITION BY cod_luna, fecha_gestion), false) AS es_primera_gestion_dia,
    coalesce(canal_origen = 'BOT' AND weight_original = max(CASE WHEN canal_origen = 'BOT' THEN weight_original END)
      OVER (PARTITION BY cod_luna, archivo_cartera, fecha_gestion), false) AS es_mejor_gestion_bot_dia,
    coalesce(canal_origen = 'HUMANO' AND weight_original = max(CASE WHEN canal_origen = 'HUMANO' THEN weight_original END)
      OVER (PARTITION BY cod_luna, archivo_cartera, fecha_gestion), false) AS es_mejor_gestion_humano_dia
  FROM ctx2
)
SELECT cod_luna, archivo_cartera, fecha_gestion, canal_origen, secuencia_gestion, es_primera_gestion_dia,
  es_mejor_gestion_bot_dia, es_mejor_gestion_humano_dia FROM scored
