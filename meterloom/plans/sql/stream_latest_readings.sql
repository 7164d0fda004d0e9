SELECT meter_id, reading_ts, reading_id, COLUMNS('^(global_|voltage|sub_)'), delivery_count FROM latest_deliveries
