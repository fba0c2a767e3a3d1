-- Each distinct pair of the enclosing query's `wanted`, once per combination of its paper rows.
-- `shared` maps a bag to its overlap: 1-4 tokens, 5-8 characters, 9-12 bigrams of the four fields.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS paper, * FROM ${tokenized_papers}
), bags AS (
    SELECT paper, unnest(range(1, 13)) AS bag,
           unnest(kept || [string_split(t, '') FOR t IN texts] || bigrams) AS items
    FROM numbered
), counts AS MATERIALIZED (
    SELECT paper, bag, item, count(*) AS n
    FROM (SELECT paper, bag, unnest(items) AS item FROM bags)
    GROUP BY ALL
), combinations AS MATERIALIZED (
    SELECT src, dst, a.paper AS paper_from, b.paper AS paper_to,
           abs(a.pub_year - b.pub_year) AS time_dist,
           [
               nullif(length(a.texts[i]), 0) + nullif(length(b.texts[i]), 0) FOR i IN range(1, 5)
           ] AS lengths
    FROM (SELECT DISTINCT src, dst FROM wanted)
    JOIN numbered a ON a.id = src
    JOIN numbered b ON b.id = dst
), per_bag AS (
    SELECT paper_from, paper_to, a.bag, sum(least(a.n, coalesce(b.n, 0))) AS n
    FROM combinations
    JOIN counts a ON a.paper = paper_from
    LEFT JOIN counts b ON b.paper = paper_to AND b.bag = a.bag AND b.item = a.item
    GROUP BY ALL
)
SELECT src, dst, time_dist, lengths, shared
FROM combinations
LEFT JOIN (
    SELECT paper_from, paper_to, map(list(bag), list(n)) AS shared FROM per_bag GROUP BY ALL
) USING (paper_from, paper_to)
