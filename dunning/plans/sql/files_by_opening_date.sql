SELECT FECHA_ASIGNACION, CAST(count(*) AS BIGINT) AS total_archivos,
  string_agg(ARCHIVO, ', ' ORDER BY ARCHIVO) AS archivos_disponibles
FROM calendario WHERE FECHA_ASIGNACION >= DATE '2025-06-30' - 7 GROUP BY FECHA_ASIGNACION ORDER BY FECHA_ASIGNACION DESC
