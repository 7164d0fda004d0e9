SELECT reading_id, meter_id, coalesce(own, by_hour, by_meter) AS filled_power,
       CASE WHEN own IS NOT NULL THEN 'measured'
            WHEN by_hour IS NOT NULL THEN 'meter_hour'
            WHEN by_meter IS NOT NULL THEN 'meter'
            ELSE 'none' END AS fill_source
FROM (SELECT reading_id, meter_id, global_active_power AS own,
             if(hour_of_day IS NULL, NULL, avg(own) OVER (PARTITION BY meter_id, hour_of_day)) AS by_hour,
             avg(own) OVER (PARTITION BY meter_id) AS by_meter
      FROM readings)
