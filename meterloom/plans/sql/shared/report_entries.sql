-- What each reading or export line contributes to the three standing reports.
SELECT feed, meter_id, unnest([
    {report: 'power_by_hour', metric: 'avg_power', group_key: reading_time, value: global_active_power},
    {report: 'avg_voltage_by_day', metric: 'avg_voltage', group_key: reading_date, value: voltage},
    {report: 'submetering_stats', metric: 'avg_sub_metering_1', group_key: NULL, value: sub_metering_1},
    {report: 'submetering_stats', metric: 'avg_sub_metering_2', group_key: NULL, value: sub_metering_2},
    {report: 'submetering_stats', metric: 'avg_sub_metering_3', group_key: NULL, value: sub_metering_3}
], recursive := true)
FROM typed
