SELECT reading_id, meter_id, reading_day, reading_ts, COLUMNS('^(global_|voltage|sub_)') FROM readings
