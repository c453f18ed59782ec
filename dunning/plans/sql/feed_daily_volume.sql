WITH raw AS (
  SELECT 'BOT' AS canal, document, "date" FROM gestiones_bot UNION ALL SELECT 'HUMANO', document, "date" FROM gestiones_humanas
), rawv AS (SELECT *, regexp_full_match(coalesce(document, ''), '[+-]?[0-9]+') AND TRY_CAST(document AS BIGINT) IS NOT NULL AS valid FROM raw)
SELECT canal, CAST("date" AS DATE) AS fecha, CAST(count(*) AS BIGINT) AS registros,
  CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS documentos_validos FROM rawv
WHERE CAST("date" AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY 1, 2 ORDER BY fecha DESC, canal LIMIT 20
