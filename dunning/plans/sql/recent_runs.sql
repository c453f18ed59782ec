SELECT "timestamp", stage_name, fecha_proceso, status, records_processed, duration_seconds, message,
  json_extract_string(execution_parameters, '$.modo_ejecucion') AS modo_ejecucion
FROM registro_ejecuciones ORDER BY "timestamp" DESC, stage_name, status LIMIT 10
