SELECT report, metric, group_key, avg(value) AS mean_value
FROM report_entries
WHERE feed = 'export'
GROUP BY ALL
