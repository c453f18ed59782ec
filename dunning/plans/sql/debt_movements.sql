WITH deu_raw AS (
  SELECT *, CAST(creado_el AS DATE) AS fecha_proceso,
    CASE WHEN regexp_matches(archivo, 'TRAN_DEUDA_[0-9]{4}') THEN
      TRY_CAST(CAST(year(creado_el) AS VARCHAR) || '-' || substr(regexp_extract(archivo, 'TRAN_DEUDA_([0-9]{4})', 1), 3, 2) || '-'
        || substr(regexp_extract(archivo, 'TRAN_DEUDA_([0-9]{4})', 1), 1, 2) AS DATE)
    ELSE CAST(creado_el AS DATE) END AS fecha_deuda
  FROM deudas WHERE archivo IS NOT NULL AND creado_el IS NOT NULL
),
shots AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nro_documento, fecha_deuda
    ORDER BY creado_el DESC, monto_exigible DESC NULLS LAST, cod_cuenta NULLS LAST) AS rn
  FROM deu_raw WHERE fecha_deuda IS NOT NULL AND nro_documento IS NOT NULL) WHERE rn = 1
), pairs AS (
  SELECT *, lead(fecha_deuda) OVER w AS fecha_siguiente, lead(monto_exigible) OVER w AS monto_siguiente
  FROM shots WINDOW w AS (PARTITION BY nro_documento ORDER BY fecha_deuda)
), paid AS (
  SELECT s.nro_documento, s.fecha_deuda, CAST(sum(CAST(p.monto_cancelado AS DECIMAL(38,10))) AS DOUBLE) AS m
  FROM pairs s JOIN pagos p ON p.nro_documento = s.nro_documento AND p.fecha_pago >= s.fecha_deuda
    AND (s.fecha_siguiente IS NULL OR p.fecha_pago < s.fecha_siguiente)
  GROUP BY s.nro_documento, s.fecha_deuda
)
SELECT nro_documento, fecha_deuda, cod_cuenta, monto_exigible, coalesce(m, 0.0::DOUBLE) AS monto_pagado, fecha_siguiente, monto_siguiente,
  monto_siguiente - (monto_exigible - coalesce(m, 0.0::DOUBLE)) AS ajuste
FROM pairs LEFT JOIN paid USING (nro_documento, fecha_deuda)
