-- The value of every tree for each row of the enclosing statement's model_input, node by node.
WITH RECURSIVE tree_nodes AS (
    SELECT model_version, tree_no, generate_subscripts(nodes, 1) AS spot, unnest(nodes) AS node
    FROM model_trees),
inputs AS (
    SELECT msno, unnest({{feature_names}}) AS feature, unnest(numbers[1:15]) AS number,
           unnest(categories) AS category, unnest(range(1, 19)) AS place
    FROM model_input),
walk AS (
    SELECT msno, tree.model_version, tree.tree_no, 1::BIGINT AS spot
    FROM (SELECT msno, unnest((SELECT list({'model_version': model_version, 'tree_no': tree_no})
                               FROM model_trees)) AS tree
          FROM model_input)
    UNION ALL
    SELECT walk.msno, model_version, tree_no,
           2 * spot + CASE WHEN number < node.threshold THEN 0
                           WHEN place > 15 AND category = node.category THEN 0 ELSE 1 END
    FROM walk
    JOIN tree_nodes USING (model_version, tree_no, spot)
    LEFT JOIN inputs ON inputs.msno = walk.msno AND inputs.feature = node.feature
    WHERE node.feature IS NOT NULL)
SELECT msno, model_version, tree_no,
       coalesce(sum(node.leaf_value) FILTER (node.feature IS NULL), 0) AS value
FROM walk LEFT JOIN tree_nodes USING (model_version, tree_no, spot) GROUP BY ALL
