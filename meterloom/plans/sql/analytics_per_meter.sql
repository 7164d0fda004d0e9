SELECT meter_id, report, metric, group_key, avg(value) AS mean_value
FROM report_entries
WHERE feed = 'online'
GROUP BY ALL
