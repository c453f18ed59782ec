SELECT ARCHIVO, FECHA_ASIGNACION, CAST(month(FECHA_ASIGNACION) AS BIGINT) AS MES_ASIGNACION, CAST(year(FECHA_ASIGNACION) AS BIGINT) AS ANNO_ASIGNACION,
  CAST(floor((dayofyear(FECHA_ASIGNACION) + 6 - dayofweek(FECHA_ASIGNACION)) / 7) AS BIGINT) AS SEMANA_ASIGNACION, CAST(dayofweek(FECHA_ASIGNACION) + 1 AS BIGINT) AS DIA_SEMANA_ASIGNACION, dayofweek(FECHA_ASIGNACION) BETWEEN 1 AND 5 AS ES_DIA_HABIL,
  strftime(FECHA_ASIGNACION, '%Y-%m') AS PERIODO_ASIGNACION,
  CAST(CANT_COD_LUNA_UNIQUE AS DOUBLE) / nullif(CAST(CANTCUENTA AS DOUBLE), 0) AS DENSIDAD_CLIENTES,
  CASE WHEN VENCIMIENTO <= 5 THEN 'INICIO_MES' WHEN VENCIMIENTO <= 15 THEN 'MEDIO_MES' WHEN VENCIMIENTO <= 25 THEN 'FIN_MES' ELSE 'FUERA_RANGO' END AS RANGO_VENCIMIENTO,
  CASE WHEN contains(upper(ARCHIVO), 'TEMPRANA') THEN 'TEMPRANA' WHEN contains(upper(ARCHIVO), 'CF_ANN') THEN 'CUOTA_FRACCION'
       WHEN contains(upper(ARCHIVO), 'AN') THEN 'ALTAS' WHEN contains(upper(ARCHIVO), 'COBRANDING') THEN 'COBRANDING' ELSE 'OTRAS' END AS TIPO_CARTERA,
  CASE WHEN FECHA_CIERRE IS NULL THEN 'ACTIVA' WHEN FECHA_CIERRE > DATE '2025-06-30' THEN 'PROGRAMADA' WHEN FECHA_CIERRE = DATE '2025-06-30' THEN 'CERRANDO_HOY' ELSE 'CERRADA' END AS ESTADO_CARTERA,
  (FECHA_CIERRE IS NULL OR FECHA_CIERRE > DATE '2025-06-30') AS ES_CARTERA_ABIERTA,
  CASE WHEN FECHA_CIERRE < FECHA_ASIGNACION THEN CAST(0 AS BIGINT) ELSE CAST(CASE WHEN (FECHA_ASIGNACION) IS NULL OR (FECHA_CIERRE) IS NULL THEN NULL ELSE (5 * floor(((greatest(FECHA_ASIGNACION, FECHA_CIERRE) + 1) - DATE '1970-01-01' + 3) / 7) + least(((greatest(FECHA_ASIGNACION, FECHA_CIERRE) + 1) - DATE '1970-01-01' + 3) % 7, 5)) - (5 * floor(((least(FECHA_ASIGNACION, FECHA_CIERRE)) - DATE '1970-01-01' + 3) / 7) + least(((least(FECHA_ASIGNACION, FECHA_CIERRE)) - DATE '1970-01-01' + 3) % 7, 5)) END AS BIGINT) END AS DURACION_CAMPANA_DIAS_HABILES
FROM calendario
