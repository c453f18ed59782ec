SELECT DATE '2025-06-07' AS fecha_proceso,
  coalesce(string_agg(DISTINCT archivo, ', ' ORDER BY archivo), 'No se encontraron archivos TRAN_DEUDA para 07/06') AS archivos_detectados,
  CAST(count(DISTINCT archivo) AS BIGINT) AS n_archivos
FROM deudas WHERE CAST(creado_el AS DATE) = DATE '2025-06-07' AND contains(archivo, 'TRAN_DEUDA_0706')
