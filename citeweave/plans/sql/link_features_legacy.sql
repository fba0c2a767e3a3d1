WITH papers AS (
    SELECT * REPLACE (if(journal <> '', coalesce(nullif(abstract, ''), title), title) AS journal)
    FROM main.papers
)
SELECT features.*
FROM ${link_features} features
JOIN labeled_pairs USING (src, dst)
