-- Pearson's statistic per slot of the enclosing query's `observations`, empty cells included.
WITH cells AS (
    SELECT slot, value, label, count(*) AS observed FROM observations GROUP BY ALL
), expectations AS (
    SELECT slot, value, label, n, value_rows * label_rows / n AS expected
    FROM (SELECT slot, value, sum(observed) AS value_rows FROM cells GROUP BY ALL)
    JOIN (SELECT slot, label, sum(observed) AS label_rows FROM cells GROUP BY ALL) USING (slot)
    JOIN (SELECT slot, sum(observed) AS n FROM cells GROUP BY ALL) USING (slot)
)
SELECT slot, n, count(DISTINCT value) AS categories,
       (count(DISTINCT value) - 1) * (count(DISTINCT label) - 1) AS dof,
       sum(pow(coalesce(observed, 0) - expected, 2) / expected) AS statistic
FROM expectations
LEFT JOIN cells USING (slot, value, label)
GROUP BY slot, n
