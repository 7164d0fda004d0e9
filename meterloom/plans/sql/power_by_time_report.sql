SELECT reading_time, avg(global_active_power) AS avg_power FROM readings GROUP BY ALL
