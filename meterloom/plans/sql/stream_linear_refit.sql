SELECT meter_id, n AS reading_count, CASE WHEN n >= 100 THEN intercept END AS intercept,
       CASE WHEN n >= 100 THEN COLUMNS('^coef_') END
FROM linear_fits
WHERE scope = 'meter'
