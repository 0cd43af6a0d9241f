-- uses: parse_weather_messages
SELECT msg_id AS weather_msg_id, event_time AS weather_time, prcp_mm FROM parse_weather_messages WHERE status = 'ok'
