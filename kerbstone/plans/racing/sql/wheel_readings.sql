-- uses: wheels
SELECT record_id, wheel, session_id, event_time, physics.WheelPressure[place] AS pressure,
       physics.TyreCoreTemp[place] AS core_temp, physics.WheelSlip[place] AS slip,
       physics.BrakeTemp[place] AS brake_temp, physics.PadLife[place] AS pad_life,
       physics.DiscLife[place] AS disc_life, physics.TyreContactPoint[place][1] AS contact_x,
       physics.TyreContactPoint[place][2] AS contact_y,
       physics.TyreContactPoint[place][3] AS contact_z
FROM telemetry_events, wheels WHERE physics IS NOT NULL
