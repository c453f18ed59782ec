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
SELECT canal_origen, CAST(NULL AS VARCHAR) AS operador_final, CAST(NULL AS VARCHAR) AS grupo_respuesta,
  CAST(NULL AS VARCHAR) AS dia_semana, CAST(count(*) AS BIGINT) AS total_gestiones, CAST(count(DISTINCT cod_luna) AS BIGINT) AS clientes_unicos,
  CAST(count(*) FILTER (WHERE es_contacto_efectivo) AS BIGINT) AS contactos_efectivos,
  CAST(count(*) FILTER (WHERE es_compromiso) AS BIGINT) AS compromisos,
  round(avg(CAST(monto_compromiso AS DECIMAL(38,10))) FILTER (WHERE es_compromiso), 2) AS monto_promedio_compromiso,
  round(CAST(count(*) FILTER (WHERE es_contacto_efectivo) AS DOUBLE) * 100 / nullif(CAST(count(*) AS DOUBLE), 0), 2) AS pct_efectividad,
  round(CAST(count(*) FILTER (WHERE es_compromiso) AS DOUBLE) * 100 / nullif(CAST(count(*) FILTER (WHERE es_contacto_efectivo) AS DOUBLE), 0), 2) AS pct_conversion_compromiso
FROM calls GROUP BY canal_origen
