-- Every leaf of every saved tree, with its weighted value and the box of features that reaches it.
WITH RECURSIVE trees AS (
    SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM saved_models
), nodes AS (
    SELECT model_id, tree_no, tree.weight, generate_subscripts(tree.nodes, 1) - 1 AS node_no,
           unnest(tree.nodes, recursive := true)
    FROM trees
), boxes AS (
    SELECT model_id, tree_no, 0 AS node_no,
           ['-inf', '-inf', '-inf']::DOUBLE[] AS lows, ['inf', 'inf', 'inf']::DOUBLE[] AS highs
    FROM trees
    UNION ALL
    SELECT model_id, tree_no, if(is_left, left_child, right_child),
           [if(f = feature AND NOT is_left, greatest(lows[f + 1], threshold), lows[f + 1]) FOR f IN range(3)],
           [if(f = feature AND is_left, least(highs[f + 1], threshold), highs[f + 1]) FOR f IN range(3)]
    FROM boxes
    JOIN (SELECT *, unnest([true, false]) AS is_left FROM nodes) USING (model_id, tree_no, node_no)
    WHERE feature IS NOT NULL
)
SELECT model_id, tree_no, weight * leaf_value AS amount,
       lows[1] AS low0, highs[1] AS high0, lows[2] AS low1, highs[2] AS high1, lows[3] AS low2, highs[3] AS high2
FROM boxes JOIN nodes USING (model_id, tree_no, node_no)
WHERE feature IS NULL
