SELECT period_level, period_label, count(*) AS reading_count,
       avg(global_active_power) AS avg_power, avg(voltage) AS avg_voltage,
       avg(sub_metering_1) AS avg_sub_metering_1,
       avg(sub_metering_2) AS avg_sub_metering_2,
       avg(sub_metering_3) AS avg_sub_metering_3
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS period_level,
             unnest([label, label[:7], label[:4], 'all']) AS period_label
      FROM (SELECT *, reading_day::VARCHAR AS label FROM readings WHERE reading_day IS NOT NULL))
GROUP BY ALL
