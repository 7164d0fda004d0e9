WITH from_files AS (
    SELECT line.* REPLACE (announced.meter_id AS meter_id)
    FROM typed AS line
    JOIN (SELECT DISTINCT file_id, meter_id, announced_at FROM export_files) AS announced USING (file_id)
    WHERE feed = 'export' AND field_count = 9 AND reading_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY announced.meter_id, reading_ts
                               ORDER BY announced_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT meter_id, reading_ts,
       coalesce(o.global_active_power, f.global_active_power) AS global_active_power,
       coalesce(o.global_reactive_power, f.global_reactive_power) AS global_reactive_power,
       coalesce(o.voltage, f.voltage) AS voltage,
       coalesce(o.global_intensity, f.global_intensity) AS global_intensity,
       coalesce(o.sub_metering_1, f.sub_metering_1) AS sub_metering_1,
       coalesce(o.sub_metering_2, f.sub_metering_2) AS sub_metering_2,
       coalesce(o.sub_metering_3, f.sub_metering_3) AS sub_metering_3,
       CASE WHEN f.feed IS NULL THEN 'online' WHEN o.feed IS NULL THEN 'file' ELSE 'both' END AS origin,
       ((o.global_active_power <> f.global_active_power) IS TRUE)::INT
       + ((o.global_reactive_power <> f.global_reactive_power) IS TRUE)::INT
       + ((o.voltage <> f.voltage) IS TRUE)::INT
       + ((o.global_intensity <> f.global_intensity) IS TRUE)::INT
       + ((o.sub_metering_1 <> f.sub_metering_1) IS TRUE)::INT
       + ((o.sub_metering_2 <> f.sub_metering_2) IS TRUE)::INT
       + ((o.sub_metering_3 <> f.sub_metering_3) IS TRUE)::INT AS differing_measures
FROM latest_deliveries AS o
FULL JOIN from_files AS f USING (meter_id, reading_ts)
