SELECT reading_date, avg(voltage) AS avg_voltage FROM readings GROUP BY ALL
