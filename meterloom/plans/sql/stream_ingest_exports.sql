SELECT file_id, count(*) FILTER (accepted) AS accepted_lines, count(*) FILTER (NOT accepted) AS rejected_lines,
       count(*) FILTER (accepted AND numbers = 7) AS complete_lines,
       min(reading_ts) FILTER (accepted) AS first_ts, max(reading_ts) FILTER (accepted) AS last_ts
FROM (SELECT file_id, reading_ts, field_count = 9 AND reading_ts IS NOT NULL AS accepted,
             list_count([*COLUMNS('^(global_|voltage|sub_)')]) AS numbers
      FROM typed WHERE feed = 'export')
GROUP BY ALL
