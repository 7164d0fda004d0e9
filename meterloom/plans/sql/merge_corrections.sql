SELECT meter_id, reading_ts, COLUMNS('^(global_|voltage|sub_)'), 'reading' AS origin
FROM latest_deliveries ANTI JOIN winning_corrections USING (meter_id, reading_ts)
UNION ALL
SELECT meter_id, reading_ts, COLUMNS('^(global_|voltage|sub_)'), 'correction'
FROM winning_corrections
WHERE change_kind = 'upsert'
