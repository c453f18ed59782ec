SELECT ARCHIVO, FECHA_ASIGNACION, FECHA_CIERRE, CAST(CASE WHEN (FECHA_ASIGNACION) IS NULL OR (FECHA_CIERRE) IS NULL THEN NULL ELSE (5 * floor(((greatest(FECHA_ASIGNACION, FECHA_CIERRE) + 1) - DATE '1970-01-01' + 3) / 7) + least(((greatest(FECHA_ASIGNACION, FECHA_CIERRE) + 1) - DATE '1970-01-01' + 3) % 7, 5)) - (5 * floor(((least(FECHA_ASIGNACION, FECHA_CIERRE)) - DATE '1970-01-01' + 3) / 7) + least(((least(FECHA_ASIGNACION, FECHA_CIERRE)) - DATE '1970-01-01' + 3) % 7, 5)) END AS BIGINT) AS dias_habiles,
  CAST(CASE WHEN (FECHA_ASIGNACION) IS NULL OR (FECHA_CIERRE_PLANIFICADA) IS NULL THEN NULL ELSE (5 * floor(((greatest(FECHA_ASIGNACION, FECHA_CIERRE_PLANIFICADA) + 1) - DATE '1970-01-01' + 3) / 7) + least(((greatest(FECHA_ASIGNACION, FECHA_CIERRE_PLANIFICADA) + 1) - DATE '1970-01-01' + 3) % 7, 5)) - (5 * floor(((least(FECHA_ASIGNACION, FECHA_CIERRE_PLANIFICADA)) - DATE '1970-01-01' + 3) / 7) + least(((least(FECHA_ASIGNACION, FECHA_CIERRE_PLANIFICADA)) - DATE '1970-01-01' + 3) % 7, 5)) END AS BIGINT) AS dias_habiles_plan FROM calendario
