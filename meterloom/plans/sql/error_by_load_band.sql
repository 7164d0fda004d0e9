SELECT model_kind, least(greatest(floor(x0 / 0.5), -1), 20)::INT AS load_band, count(*) AS reading_count,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM newest_predictions
GROUP BY ALL
