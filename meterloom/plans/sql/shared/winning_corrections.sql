SELECT *
FROM typed
WHERE feed = 'correction' AND reading_ts IS NOT NULL AND change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY issued_at DESC, correction_id DESC) = 1
