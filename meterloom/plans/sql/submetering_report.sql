SELECT avg(sub_metering_1) AS avg_sub_metering_1,
       avg(sub_metering_2) AS avg_sub_metering_2,
       avg(sub_metering_3) AS avg_sub_metering_3
FROM readings
