-- A leaf adds its value for the share of readings whose other two features fall into its box.
WITH settings AS (
    SELECT name AS feature_name, decile, cut,
           list_position(['global_active_power', 'global_reactive_power', 'global_intensity'], name) AS place
    FROM deciles
    WHERE NOT only_dated AND place IS NOT NULL
), shares AS (
    SELECT model_id, tree_no, amount, [low0, low1, low2] AS lows, [high0, high1, high2] AS highs,
           [avg((in1 AND in2)::INT), avg((in0 AND in2)::INT), avg((in0 AND in1)::INT)] AS share
    FROM (SELECT *, x0 > low0 AND x0 <= high0 AS in0, x1 > low1 AND x1 <= high1 AS in1,
                 x2 > low2 AND x2 <= high2 AS in2
          FROM leaves SEMI JOIN newest_models USING (model_id) JOIN complete ON true)
    GROUP BY model_id, tree_no, amount, low0, low1, low2, high0, high1, high2
), tree_means AS (
    SELECT model_id, feature_name, decile, sum(amount * share[place]) AS tree_mean
    FROM settings JOIN shares ON cut > lows[place] AND cut <= highs[place]
    GROUP BY ALL
)
SELECT model_kind, feature_name, decile, cut AS feature_value,
       intercept + coalesce(tree_mean, list_sum([coefficients[f] * if(f = place, cut, means[f]) FOR f IN [1, 2, 3]]), 0)
           AS avg_prediction
FROM newest_models
JOIN settings ON true
JOIN (SELECT [avg(x0), avg(x1), avg(x2)] AS means FROM complete) ON true
LEFT JOIN tree_means USING (model_id, feature_name, decile)
