WITH calls AS (SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(document, '[+-]?[0-9]+') THEN TRY_CAST(document AS BIGINT) END AS cod_luna, CAST("date" AS DATE) AS fecha_gestion, "date" AS timestamp_gestion, 'BOT' AS canal_origen,
    'VOICEBOT' AS nombre_agente_original, 'VOICEBOT' AS operador_final, management AS management_original,
    sub_management AS sub_management_original, compromiso AS compromiso_original,
    CASE WHEN coalesce(compromiso, '') <> '' THEN 'COMPROMISO' WHEN coalesce(management, '') <> '' THEN 'CONTACTO' ELSE 'GESTION' END AS grupo_respuesta,
    coalesce(management, 'SIN_MANAGEMENT') AS nivel_1, coalesce(sub_management, 'SIN_SUB_MANAGEMENT') AS nivel_2,
    coalesce(compromiso, '') <> '' AS es_compromiso, TRY_CAST(compromiso AS DOUBLE) AS monto_compromiso,
    CAST(fecha_compromiso AS DATE) AS fecha_compromiso, coalesce(management, '') <> '' AS es_contacto_efectivo, weight AS weight_original
  FROM gestiones_bot
  UNION ALL
  SELECT CASE WHEN regexp_full_match(document, '[+-]?[0-9]+') THEN TRY_CAST(document AS BIGINT) END, CAST("date" AS DATE), "date", 'HUMANO', nombre_agente, coalesce(nombre_agente, 'AGENTE_HUMANO'),
    management, sub_management, n3,
    CASE WHEN coalesce(monto_compromiso > 0, false) THEN 'COMPROMISO' WHEN coalesce(management, '') <> '' THEN 'CONTACTO' ELSE 'GESTION' END,
    coalesce(management, 'SIN_MANAGEMENT'), coalesce(sub_management, 'SIN_SUB_MANAGEMENT'),
    coalesce(monto_compromiso > 0, false), monto_compromiso, fecha_compromiso, coalesce(management, '') <> '', weight
  FROM gestiones_humanas
) WHERE cod_luna IS NOT NULL)
SELECT k.canal_origen, CAST(count(*) AS BIGINT) AS filas_tras_join,
  CAST(count(c.ARCHIVO) AS BIGINT) AS filas_con_cartera, CAST(count(DISTINCT c.ARCHIVO) AS BIGINT) AS carteras_distintas,
  CAST((SELECT count(*) FROM calls x WHERE x.canal_origen = k.canal_origen AND x.fecha_gestion = DATE '2025-06-07') AS BIGINT) AS gestiones_origen
FROM calls k LEFT JOIN calendario c ON c.FECHA_ASIGNACION = k.fecha_gestion WHERE k.fecha_gestion = DATE '2025-06-07' GROUP BY k.canal_origen ORDER BY k.canal_origen
