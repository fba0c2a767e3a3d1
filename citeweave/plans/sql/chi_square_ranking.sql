-- The slots of the enclosing query's `observations`, ranked by p-value.
-- The p-value is one minus the Poisson series of the lower incomplete gamma function.
WITH tests AS (
    SELECT *, dof / 2 AS a, statistic / 2 AS x FROM ${pearson_statistic}
), tails AS (
    SELECT slot, statistic, dof,
           CASE
               WHEN dof = 0 OR x = 0 THEN 1
               WHEN x > a + 10 * sqrt(a) + 50 THEN 0
               ELSE round(greatest(0, 1 - list_sum([
                   exp((a + i) * ln(x) - x - lgamma(a + i + 1))
                   FOR i IN range((30 * sqrt(x) + 200)::BIGINT)
               ])), 8)
           END AS p_value
    FROM tests
)
SELECT slot, feature, statistic, dof, p_value,
       (row_number() OVER (ORDER BY p_value, slot))::INT AS feature_rank,
       feature_rank = 1 AS selected
FROM tails
JOIN ${twelve_feature_slots} USING (slot)
