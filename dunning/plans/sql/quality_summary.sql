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
asg_staged AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cod_luna, cod_cuenta, archivo ORDER BY fecha_proceso) AS rn
  FROM asg_batches WHERE fecha_proceso <= DATE '2025-06-07') WHERE rn = 1
),
b AS (SELECT * FROM asg_batches WHERE fecha_proceso = DATE '2025-06-07'),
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
asg_acct AS (
  SELECT * EXCLUDE (rn) FROM (SELECT cod_cuenta, fecha_asignacion, cod_luna, archivo, segmento_gestion, tipo_cartera,
    row_number() OVER (PARTITION BY cod_cuenta, fecha_asignacion ORDER BY cod_luna, archivo, segmento_gestion NULLS FIRST, tipo_cartera NULLS FIRST) AS rn
    FROM asg_staged) WHERE rn = 1
), deu_matched AS (
  SELECT d.*, c.ARCHIVO AS c_archivo, c.FECHA_ASIGNACION AS c_open, c.FECHA_CIERRE AS c_cierre,
    a.cod_luna AS a_cod_luna, a.archivo AS a_archivo, a.segmento_gestion AS a_seg, a.tipo_cartera AS a_tipo, a.fecha_asignacion AS a_fa
  FROM deu_dated d LEFT JOIN calendario c ON c.FECHA_TRANDEUDA = d.fecha_deuda
  LEFT JOIN asg_acct a ON a.cod_cuenta = d.cod_cuenta AND a.fecha_asignacion = c.FECHA_ASIGNACION AND a.fecha_asignacion <= d.fecha_proceso
  WHERE d.fecha_proceso BETWEEN DATE '2025-06-07' AND DATE '2025-06-07'
), deu_picked AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY fecha_proceso, cod_cuenta, nro_documento, archivo, fecha_deuda
    ORDER BY (a_cod_luna IS NULL), c_open DESC NULLS FIRST, c_archivo NULLS FIRST, a_cod_luna NULLS FIRST, a_archivo NULLS FIRST,
    c_open NULLS FIRST, c_cierre NULLS FIRST) AS rn FROM deu_matched) WHERE rn = 1
), deb AS (
  SELECT fecha_proceso, cod_cuenta, nro_documento, archivo, fecha_deuda, monto_exigible, creado_el,
    CASE WHEN c_archivo IS NOT NULL THEN fecha_deuda END AS fecha_trandeuda, a_fa AS fecha_asignacion,
    a_cod_luna AS cod_luna, a_seg AS segmento_gestion, a_tipo AS tipo_cartera,
    a_cod_luna IS NOT NULL AS tiene_asignacion, a_cod_luna IS NOT NULL AS es_gestionable, a_cod_luna IS NOT NULL AS es_medible,
    CASE WHEN a_cod_luna IS NOT NULL THEN monto_exigible ELSE 0.0 END AS monto_gestionable,
    CASE WHEN a_cod_luna IS NOT NULL THEN monto_exigible ELSE 0.0 END AS monto_medible,
    EXISTS (SELECT 1 FROM calendario k WHERE k.FECHA_ASIGNACION = deu_picked.fecha_proceso) AS es_dia_apertura,
    'ACTIVA' AS estado_deuda
  FROM deu_picked
), debts AS (
  SELECT *, CASE WHEN es_dia_apertura THEN 'APERTURA' ELSE 'SUBSIGUIENTE' END AS tipo_activacion,
    CAST(row_number() OVER (PARTITION BY fecha_proceso, cod_cuenta ORDER BY fecha_deuda NULLS FIRST, creado_el NULLS FIRST,
      nro_documento NULLS FIRST, archivo NULLS FIRST) AS BIGINT) AS secuencia_activacion
  FROM deb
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
),
pay AS (
  SELECT nro_documento, fecha_pago, CAST(sum(CAST(monto_cancelado AS DECIMAL(38,10))) AS DOUBLE) AS monto_pagado FROM pagos
  WHERE nro_documento IS NOT NULL AND fecha_pago IS NOT NULL AND fecha_pago >= DATE '2025-06-07' AND fecha_pago <= DATE '2025-06-07' GROUP BY nro_documento, fecha_pago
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
, ac AS (SELECT 'TEST_UNIQUE_KEYS' AS test_name, CAST(NULL AS VARCHAR) AS campo, CAST(n AS BIGINT) AS violaciones, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS resultado
FROM (SELECT count(*) AS n FROM (SELECT cod_luna, cod_cuenta, archivo FROM b GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'TEST_OBJETIVO_RANGO', NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE NOT objetivo_recupero BETWEEN 0 AND 1) AS n FROM b)
UNION ALL SELECT 'TEST_CATEGORIA_VENCIMIENTO', NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE categoria_vencimiento NOT IN
  ('SIN_VENCIMIENTO', 'VENCIDO', 'POR_VENCER_30D', 'POR_VENCER_60D', 'POR_VENCER_90D', 'VIGENTE_MAS_90D')) AS n FROM b)
UNION ALL SELECT 'TEST_JOIN_CALENDARIO', NULL, n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE fecha_asignacion IS NULL) AS n FROM b)
UNION ALL SELECT 'TEST_NOT_NULL', campo, n, 'FAIL' FROM (
  SELECT 'cod_luna' AS campo, count(*) FILTER (WHERE cod_luna IS NULL) AS n FROM b
  UNION ALL SELECT 'servicio', count(*) FILTER (WHERE servicio IS NULL) FROM b
  UNION ALL SELECT 'segmento_gestion', count(*) FILTER (WHERE segmento_gestion IS NULL) FROM b) WHERE n > 0),
ac2 AS (SELECT test_name, resultado FROM ac UNION ALL SELECT 'TEST_NOT_NULL', 'PASS' WHERE NOT EXISTS (SELECT 1 FROM ac WHERE test_name = 'TEST_NOT_NULL')),
dc AS (SELECT 'TEST_UNIQUE_KEYS_DEUDAS' AS test_name, CAST(n AS BIGINT) AS violaciones, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS resultado
FROM (SELECT count(*) AS n FROM (SELECT cod_cuenta, nro_documento, archivo, fecha_deuda FROM debts GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'TEST_FECHA_CONSTRUCCION', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE regexp_matches(archivo, 'TRAN_DEUDA_[0-9]{4}') AND fecha_deuda IS NULL) AS n FROM debts)
UNION ALL SELECT 'TEST_MEDIBILIDAD_TRANDEUDA', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE es_medible AND (fecha_trandeuda IS NULL OR fecha_trandeuda <> fecha_deuda)) AS n FROM debts)
UNION ALL SELECT 'TEST_CALCULO_MONTOS', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE
  (NOT es_gestionable AND monto_gestionable > 0) OR (es_gestionable AND monto_gestionable IS DISTINCT FROM monto_exigible)
  OR (NOT es_medible AND monto_medible > 0) OR (es_medible AND monto_medible IS DISTINCT FROM monto_exigible)) AS n FROM debts)
UNION ALL SELECT 'TEST_LOGICA_MEDIBLE_TRANDEUDA', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE es_medible AND (NOT es_gestionable
  OR fecha_trandeuda IS NULL OR fecha_trandeuda <> fecha_deuda)) AS n FROM debts)
UNION ALL SELECT 'TEST_TIPOS_ACTIVACION', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE tipo_activacion NOT IN ('APERTURA', 'SUBSIGUIENTE', 'REACTIVACION')) AS n FROM debts)
UNION ALL SELECT 'TEST_RANGOS_MONTOS', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE monto_exigible < 0 OR monto_gestionable < 0 OR monto_medible < 0) AS n FROM debts)
UNION ALL SELECT 'TEST_CONSISTENCIA_ASIGNACION', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE tiene_asignacion <> es_gestionable) AS n FROM debts)
UNION ALL SELECT 'TEST_COBERTURA_TRANDEUDA', CASE WHEN low THEN 1 ELSE 0 END, CASE WHEN low THEN 'WARN' ELSE 'PASS' END FROM (
  SELECT coalesce(round(CAST(count(*) FILTER (WHERE fecha_trandeuda IS NOT NULL) AS DOUBLE) * 100 / nullif(CAST(count(*) AS DOUBLE), 0), 2) < 50, true) AS low FROM debts)), ic AS (SELECT 'TEST_UNIQUE_KEYS_GESTIONES' AS test_name, CAST(n AS BIGINT) AS violaciones, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS resultado
FROM (SELECT count(*) AS n FROM (SELECT cod_luna, fecha_gestion, canal_origen, secuencia_gestion FROM scored GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'TEST_CANALES_VALIDOS', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE canal_origen NOT IN ('BOT', 'HUMANO')) AS n FROM scored)
UNION ALL SELECT 'TEST_SECUENCIA_GESTIONES', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE secuencia_gestion <= 0) AS n FROM scored)
UNION ALL SELECT 'TEST_HOMOLOGACION_BOT', n, CASE WHEN n = 0 THEN 'PASS' WHEN n <= 9 THEN 'WARN' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE canal_origen = 'BOT' AND grupo_respuesta = management_original
  AND management_original <> 'SIN_MANAGEMENT') AS n FROM scored)
UNION ALL SELECT 'TEST_HOMOLOGACION_HUMANO', n, CASE WHEN n = 0 THEN 'PASS' WHEN n <= 9 THEN 'WARN' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE canal_origen = 'HUMANO' AND grupo_respuesta = management_original
  AND management_original <> 'SIN_MANAGEMENT') AS n FROM scored)
UNION ALL SELECT 'TEST_MONTOS_COMPROMISO', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE monto_compromiso < 0 OR (es_compromiso AND monto_compromiso = 0)
  OR (canal_origen = 'HUMANO' AND monto_compromiso > 0 AND NOT es_compromiso)) AS n FROM scored)
UNION ALL SELECT 'TEST_PRIMERA_GESTION_DIA', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) AS n FROM (SELECT cod_luna, fecha_gestion FROM scored GROUP BY ALL
  HAVING count(*) FILTER (WHERE es_primera_gestion_dia) <> 1))
UNION ALL SELECT 'TEST_OPERADORES_BOT', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE canal_origen = 'BOT' AND operador_final <> 'SISTEMA_BOT') AS n FROM scored)
UNION ALL SELECT 'TEST_MEDIBILIDAD_GESTIONES', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE es_gestion_medible AND NOT tiene_asignacion AND NOT tiene_deuda) AS n FROM scored)
UNION ALL SELECT 'TEST_DIAS_SEMANA', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE dayname(fecha_gestion) NOT IN
  ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')) AS n FROM scored)), pc AS (SELECT 'TEST_UNIQUE_KEYS_PAGOS' AS test_name, CAST(n AS BIGINT) AS violaciones, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS resultado
FROM (SELECT count(*) AS n FROM (SELECT nro_documento, fecha_pago FROM apc GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'TEST_SCORE_EFECTIVIDAD_RANGO', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE NOT efectividad_atribucion BETWEEN 0 AND 1) AS n FROM apc)
UNION ALL SELECT 'TEST_TIPOS_PAGO_VALIDOS', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE tipo_pago NOT IN ('PUNTUAL', 'TARDIO_PDP', 'POST_GESTION', 'ESPONTANEO')) AS n FROM apc)
UNION ALL SELECT 'TEST_CATEGORIAS_EFECTIVIDAD', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE categoria_efectividad NOT IN ('ALTA', 'MEDIA', 'BAJA', 'SIN_ATRIBUCION')) AS n FROM apc)
UNION ALL SELECT 'TEST_CONSISTENCIA_PDP', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE (es_pago_con_pdp AND fecha_compromiso IS NULL)
  OR (pdp_estaba_vigente AND NOT es_pago_con_pdp) OR (pago_es_puntual AND (NOT es_pago_con_pdp OR fecha_compromiso IS NULL))) AS n FROM apc)
UNION ALL SELECT 'TEST_CONSISTENCIA_GESTION', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE tiene_gestion_previa <> (fecha_gestion_atribuida IS NOT NULL)
  OR tiene_gestion_previa <> (canal_atribuido <> 'SIN_GESTION_PREVIA')) AS n FROM apc)
UNION ALL SELECT 'TEST_CALCULO_DIAS_GESTION_PAGO', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE dias_entre_gestion_y_pago < 0
  OR (dias_entre_gestion_y_pago IS NOT NULL AND fecha_gestion_atribuida IS NULL) OR (dias_entre_gestion_y_pago IS NULL AND fecha_gestion_atribuida IS NOT NULL)) AS n FROM apc)
UNION ALL SELECT 'TEST_MONTOS_POSITIVOS', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE monto_pagado <= 0 OR monto_compromiso <= 0) AS n FROM apc)
UNION ALL SELECT 'TEST_COBERTURA_CONTEXTO_CARTERA', CASE WHEN low THEN 1 ELSE 0 END, CASE WHEN low THEN 'WARN' ELSE 'PASS' END FROM (
  SELECT coalesce(round(CAST(count(*) FILTER (WHERE cartera IS NOT NULL AND vencimiento IS NOT NULL) AS DOUBLE) * 100 / nullif(CAST(count(*) AS DOUBLE), 0), 2) < 90, true) AS low FROM apc)
UNION ALL SELECT 'TEST_COHERENCIA_SCORE_CATEGORIA', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM (SELECT count(*) FILTER (WHERE categoria_efectividad <>
  CASE WHEN efectividad_atribucion >= 0.8 THEN 'ALTA' WHEN efectividad_atribucion >= 0.4 THEN 'MEDIA' WHEN efectividad_atribucion > 0 THEN 'BAJA' ELSE 'SIN_ATRIBUCION' END) AS n FROM apc)),
allr AS (SELECT 'asignacion' AS etapa, resultado FROM ac2 UNION ALL SELECT 'deudas', resultado FROM dc
  UNION ALL SELECT 'gestiones', resultado FROM ic UNION ALL SELECT 'pagos', resultado FROM pc),
agg AS (SELECT etapa, count(*) AS t, count(*) FILTER (WHERE resultado = 'PASS') AS p, count(*) FILTER (WHERE resultado = 'FAIL') AS f,
  count(*) FILTER (WHERE resultado = 'WARN') AS w FROM allr GROUP BY etapa
  UNION ALL SELECT 'TOTAL', count(*), count(*) FILTER (WHERE resultado = 'PASS'), count(*) FILTER (WHERE resultado = 'FAIL'),
  count(*) FILTER (WHERE resultado = 'WARN') FROM allr)
SELECT etapa, CAST(t AS BIGINT) AS total_tests, CAST(p AS BIGINT) AS tests_passed, CAST(f AS BIGINT) AS tests_failed,
  CAST(w AS BIGINT) AS tests_warned, round(CAST(p AS DOUBLE) * 100 / nullif(CAST(t AS DOUBLE), 0), 2) AS success_rate, coalesce(round(CAST(p AS DOUBLE) * 100 / nullif(CAST(t AS DOUBLE), 0), 2) >= 95, false) AS cumple_umbral FROM agg
