-- ROC AUC per name of the enclosing query's `scored`, by the Mann-Whitney rank sum.
SELECT name, count(*) FILTER (label = 1) AS links, count(*) FILTER (label = 0) AS non_links,
       (sum(mid_rank) FILTER (label = 1) - links * (links + 1) / 2) / nullif(links * non_links, 0)
           AS auc
FROM (
    SELECT name, label,
           rank() OVER (PARTITION BY name ORDER BY score)
               + (count(*) OVER (PARTITION BY name, score) - 1) / 2 AS mid_rank
    FROM scored
    WHERE label IN (0, 1) AND score IS NOT NULL
)
GROUP BY name
