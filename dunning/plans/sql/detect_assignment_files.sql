SELECT DATE '2025-06-07' AS fecha_proceso,
  coalesce(string_agg(ARCHIVO, ', ' ORDER BY ARCHIVO), 'No se encontraron archivos para la fecha especificada') AS archivos_detectados,
  CAST(count(*) AS BIGINT) AS n_archivos FROM calendario WHERE FECHA_ASIGNACION = DATE '2025-06-07'
