WITH keys AS (
    SELECT reading_ts::DATE AS reading_day, c.change_kind, r.voltage AS before,
           CASE c.change_kind WHEN 'upsert' THEN c.voltage WHEN 'delete' THEN NULL ELSE r.voltage END AS after
    FROM latest_deliveries AS r FULL JOIN winning_corrections AS c USING (meter_id, reading_ts)
)
SELECT reading_day, count(change_kind) AS corrected_keys,
       count(before) AS count_before, avg(before) AS avg_voltage_before,
       count(after) AS count_after, avg(after) AS avg_voltage_after
FROM keys
GROUP BY ALL
HAVING corrected_keys > 0
