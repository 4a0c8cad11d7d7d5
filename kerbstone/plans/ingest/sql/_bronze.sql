-- uses: envelopes
SELECT * REPLACE (coalesce(nullif(usuario_id, ''), 'unknown') AS usuario_id,
                  coalesce(nullif(session_id, ''), 'no_session') AS session_id),
       epoch_ms(floor(event_time / 300000)::BIGINT * 300000) AS window_start,
       CASE topic WHEN 'telemetry.physics.v1' THEN 'telemetry_physics'
                  WHEN 'telemetry.graphics.v1' THEN 'telemetry_graphics'
                  WHEN 'telemetry.static.v1' THEN 'telemetry_statics'
                  ELSE replace(topic, '.', '_') END AS bronze_table
FROM envelopes
