SELECT * FROM (SELECT CASE WHEN regexp_full_match(document, '[+-]?[0-9]+') THEN TRY_CAST(document AS BIGINT) END AS cod_luna,
  CAST("date" AS DATE) AS fecha_gestion, "date" AS timestamp_gestion, 'HUMANO' AS canal_origen, agent AS nombre_agente_original,
  coalesce(agent, 'AGENTE_HUMANO') AS operador_final, compromise AS compromiso_original,
  CASE WHEN compromise IS NOT NULL THEN 'COMPROMISO' WHEN management IS NOT NULL THEN 'CONTACTO' ELSE 'GESTION' END AS grupo_respuesta,
  coalesce(management, 'SIN_MANAGEMENT') AS nivel_1, coalesce(sub_management, 'SIN_SUB_MANAGEMENT') AS nivel_2,
  compromise IS NOT NULL AS es_compromiso, TRY_CAST(compromise AS DOUBLE) AS monto_compromiso,
  TRY_CAST(TRY_STRPTIME(compromise, '%Y-%m-%d') AS DATE) AS fecha_compromiso, management IS NOT NULL AS es_contacto_efectivo,
  weight AS weight_original FROM gestiones_legado) WHERE cod_luna IS NOT NULL
