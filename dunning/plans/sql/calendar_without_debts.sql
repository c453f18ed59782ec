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
),
asg_staged AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cod_luna, cod_cuenta, archivo ORDER BY fecha_proceso) AS rn
  FROM asg_batches WHERE fecha_proceso <= DATE '2025-06-07') WHERE rn = 1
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
)
SELECT c.FECHA_TRANDEUDA, c.ARCHIVO AS cartera,
  'Posible archivo esperado: TRAN_DEUDA_' || strftime(c.FECHA_TRANDEUDA, '%d%m') AS archivo_esperado
FROM calendario c WHERE c.FECHA_ASIGNACION = DATE '2025-06-07' AND NOT EXISTS (SELECT 1 FROM debts d WHERE d.fecha_trandeuda = c.FECHA_TRANDEUDA)
