WITH arcs AS ${training_arcs}, held_out AS (
    SELECT DISTINCT src, dst
    FROM ${split_pairs}
    ANTI JOIN arcs ON id = src AND neighbour = dst
    WHERE NOT training AND label = 1 AND src <> dst
), ranked AS (
    SELECT src, suggestion_rank
    FROM held_out
    LEFT JOIN ${ranked_suggestions} ON id = src AND suggested_id = dst
)
SELECT k, count(src) AS targets, count(*) FILTER (suggestion_rank <= k) AS hits,
       hits / nullif(targets, 0) AS recall
FROM (VALUES (1), (5), (10)) AS cutoffs (k)
LEFT JOIN ranked ON true
GROUP BY k
