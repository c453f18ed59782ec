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
) WHERE cod_luna IS NOT NULL),
calls_h AS (SELECT * FROM calls WHERE fecha_gestion = DATE '2025-06-07'),
bmap AS (SELECT bot_management, bot_sub_management, bot_compromiso, min(contactabilidad_homologada) AS g, max(es_pdp_homologado) AS p
  FROM homologacion_bot GROUP BY ALL),
hmap AS (SELECT management, min(contactabilidad) AS g, bool_or(upper(pdp) = 'SI') AS p FROM homologacion_humana GROUP BY ALL),
homo AS (
  SELECT k.*, coalesce(CASE WHEN k.canal_origen = 'BOT' THEN b.g WHEN k.canal_origen = 'HUMANO' THEN h.g END, coalesce(k.management_original, 'SIN_MANAGEMENT')) AS grupo_h,
    coalesce(CASE WHEN k.canal_origen = 'BOT' THEN b.p = 1 WHEN k.canal_origen = 'HUMANO' THEN h.p END, false) AS compromiso_h
  FROM calls_h k
  LEFT JOIN bmap b ON k.canal_origen = 'BOT' AND b.bot_management = coalesce(k.management_original, 'SIN_MANAGEMENT')
    AND b.bot_sub_management = k.sub_management_original AND b.bot_compromiso = coalesce(k.compromiso_original, '')
  LEFT JOIN hmap h ON k.canal_origen = 'HUMANO' AND h.management = coalesce(k.management_original, 'SIN_MANAGEMENT')
)
SELECT canal_origen, CAST(count(*) AS BIGINT) AS total_gestiones,
  round(CAST(count(*) FILTER (WHERE NOT coalesce(grupo_h = management_original, false)) AS DOUBLE) * 100 / nullif(CAST(count(*) AS DOUBLE), 0), 2) AS pct_homologacion,
  round(CAST(count(*) FILTER (WHERE nivel_1 <> 'SIN_MANAGEMENT') AS DOUBLE) * 100 / nullif(CAST(count(*) AS DOUBLE), 0), 2) AS pct_con_nivel_1,
  round(CAST(count(*) FILTER (WHERE nivel_2 <> 'SIN_SUB_MANAGEMENT') AS DOUBLE) * 100 / nullif(CAST(count(*) AS DOUBLE), 0), 2) AS pct_con_nivel_2,
  CAST(count(DISTINCT management_original) AS BIGINT) AS management_originales_distintos,
  CAST(count(DISTINCT grupo_h) AS BIGINT) AS grupos_respuesta_distintos,
  CASE WHEN count(*) FILTER (WHERE NOT coalesce(grupo_h = management_original, false)) * 1.0 / count(*) >= 0.8 THEN '✅ Buena homologación'
    WHEN count(*) FILTER (WHERE NOT coalesce(grupo_h = management_original, false)) * 1.0 / count(*) >= 0.5 THEN '⚠️ Homologación parcial'
    ELSE '❌ Revisar homologación' END AS evaluacion
FROM homo GROUP BY canal_origen ORDER BY canal_origen
