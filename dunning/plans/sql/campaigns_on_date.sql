WITH days AS (SELECT CAST(range AS DATE) AS fecha FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY))
SELECT d.fecha, c.ARCHIVO, c.FECHA_ASIGNACION, c.FECHA_TRANDEUDA, c.FECHA_CIERRE,
  coalesce(c.FECHA_ASIGNACION = d.fecha, false) AS abre, coalesce(c.FECHA_TRANDEUDA = d.fecha, false) AS es_snapshot,
  coalesce(c.FECHA_ASIGNACION <= d.fecha AND d.fecha <= c.FECHA_CIERRE, false) AS en_curso
FROM days d JOIN calendario c ON c.FECHA_ASIGNACION = d.fecha OR c.FECHA_TRANDEUDA = d.fecha
  OR (c.FECHA_ASIGNACION <= d.fecha AND d.fecha <= c.FECHA_CIERRE)
