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
pay AS (
  SELECT nro_documento, fecha_pago, CAST(sum(CAST(monto_cancelado AS DECIMAL(38,10))) AS DOUBLE) AS monto_pagado FROM pagos
  WHERE nro_documento IS NOT NULL AND fecha_pago IS NOT NULL AND fecha_pago >= DATE '2025-01-01' AND fecha_pago <= DATE '2025-06-30' GROUP BY nro_documento, fecha_pago
), acc AS (SELECT DISTINCT nro_documento, cod_cuenta FROM deu_dated WHERE cod_cuenta IS NOT NULL),
pctx AS (
  SELECT * EXCLUDE (rn) FROM (SELECT p.*, a.cod_cuenta, a.cod_luna, a.tipo_cartera AS cartera, a.servicio, a.fecha_vencimiento AS vencimiento,
    a.categoria_vencimiento, a.archivo AS id_archivo_asignacion, a.fecha_asignacion AS fecha_ultima_asignacion,
    row_number() OVER (PARTITION BY p.nro_documento, p.fecha_pago ORDER BY a.fecha_asignacion DESC, a.archivo, a.cod_cuenta, a.cod_luna,
      a.tipo_cartera, a.servicio, a.fecha_vencimiento, a.categoria_vencimiento) AS rn
    FROM pay p JOIN acc USING (nro_documento) JOIN asg_all a ON a.cod_cuenta = acc.cod_cuenta) WHERE rn = 1
), asof_pick AS (
  SELECT * EXCLUDE (rn) FROM (SELECT x.*, k.fecha_gestion AS k_dia, k.canal_origen AS k_canal, k.operador_final AS k_op,
    k.fecha_compromiso AS k_fc, k.monto_compromiso AS k_monto, k.es_compromiso AS k_prom,
    row_number() OVER (PARTITION BY x.nro_documento, x.fecha_pago ORDER BY k.timestamp_gestion DESC NULLS LAST,
      CASE WHEN k.canal_origen = 'BOT' THEN 0 ELSE 1 END, k.monto_compromiso DESC NULLS LAST, k.es_compromiso DESC NULLS LAST,
      k.fecha_compromiso DESC NULLS LAST, k.operador_final) AS rn
    FROM pctx x LEFT JOIN calls k ON k.cod_luna = CAST(x.cod_luna AS BIGINT) AND k.fecha_gestion <= x.fecha_pago) WHERE rn = 1
), flags AS (
  SELECT *, coalesce(k_prom, false) AS es_pago_con_pdp, k_dia IS NOT NULL AS tiene_gestion_previa,
    CAST(fecha_pago - k_dia AS BIGINT) AS dias_entre_gestion_y_pago FROM asof_pick
), ap AS (
  SELECT nro_documento, fecha_pago, monto_pagado, cod_luna, cod_cuenta, cartera, servicio, vencimiento, categoria_vencimiento,
    id_archivo_asignacion, fecha_ultima_asignacion, k_dia AS fecha_gestion_atribuida,
    coalesce(k_canal, 'SIN_GESTION_PREVIA') AS canal_atribuido, coalesce(k_op, 'SIN_GESTION_PREVIA') AS operador_atribuido,
    k_fc AS fecha_compromiso, k_monto AS monto_compromiso, es_pago_con_pdp,
    coalesce(es_pago_con_pdp AND fecha_pago BETWEEN k_fc AND k_fc + 7, false) AS pdp_estaba_vigente,
    coalesce(es_pago_con_pdp AND fecha_pago = k_fc, false) AS pago_es_puntual,
    tiene_gestion_previa, dias_entre_gestion_y_pago,
    CASE WHEN es_pago_con_pdp AND fecha_pago = k_fc THEN 1.0 WHEN es_pago_con_pdp AND fecha_pago <= k_fc + 3 THEN 0.8
      WHEN es_pago_con_pdp AND fecha_pago <= k_fc + 7 THEN 0.6 WHEN dias_entre_gestion_y_pago <= 7 THEN 0.4
      WHEN tiene_gestion_previa THEN 0.2 ELSE 0.0 END::DOUBLE AS efectividad_atribucion,
    CASE WHEN es_pago_con_pdp AND fecha_pago = k_fc THEN 'PUNTUAL' WHEN es_pago_con_pdp AND fecha_pago <= k_fc + 7 THEN 'TARDIO_PDP'
      WHEN tiene_gestion_previa THEN 'POST_GESTION' ELSE 'ESPONTANEO' END AS tipo_pago
  FROM flags
), apc AS (
  SELECT *, CASE WHEN efectividad_atribucion >= 0.8 THEN 'ALTA' WHEN efectividad_atribucion >= 0.4 THEN 'MEDIA'
    WHEN efectividad_atribucion > 0 THEN 'BAJA' ELSE 'SIN_ATRIBUCION' END AS categoria_efectividad FROM ap
)
SELECT nro_documento, fecha_pago, monto_pagado, cod_luna, cod_cuenta, cartera, servicio, vencimiento, categoria_vencimiento,
  id_archivo_asignacion, fecha_ultima_asignacion, fecha_gestion_atribuida, canal_atribuido, operador_atribuido, fecha_compromiso,
  monto_compromiso, es_pago_con_pdp, pdp_estaba_vigente, pago_es_puntual, tiene_gestion_previa, dias_entre_gestion_y_pago,
  efectividad_atribucion, tipo_pago, categoria_efectividad FROM apc
