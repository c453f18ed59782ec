WITH raw AS (
  SELECT 'BOT' AS canal, document, "date" FROM gestiones_bot UNION ALL SELECT 'HUMANO', document, "date" FROM gestiones_humanas
), rawv AS (SELECT *, regexp_full_match(coalesce(document, ''), '[+-]?[0-9]+') AND TRY_CAST(document AS BIGINT) IS NOT NULL AS valid FROM raw)
SELECT f.fuente, CAST(count(r.canal) AS BIGINT) AS total_registros,
  CAST(count(*) FILTER (WHERE r.valid) AS BIGINT) AS documentos_validos, min(CAST(r."date" AS DATE)) AS fecha_min,
  max(CAST(r."date" AS DATE)) AS fecha_max, CAST(count(DISTINCT CAST(r."date" AS DATE)) AS BIGINT) AS dias_distintos
FROM (VALUES ('BOT'), ('HUMANO')) f(fuente) LEFT JOIN rawv r ON r.canal = f.fuente GROUP BY f.fuente ORDER BY f.fuente
