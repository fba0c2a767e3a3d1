WITH wrote AS MATERIALIZED (
    SELECT DISTINCT id, trim(lower(piece), ' ') AS name
    FROM (SELECT id, unnest(string_split(authors, ',')) AS piece FROM papers)
    WHERE id IS NOT NULL AND name <> ''
), cites AS MATERIALIZED (
    SELECT a.name AS citer, b.name AS cited, count(*) AS n
    FROM ${citation_links}
    JOIN wrote a ON a.id = src
    JOIN wrote b ON b.id = dst
    GROUP BY ALL
)
SELECT forth.citer AS author, forth.cited AS suggested_author,
       forth.n AS citations_given, back.n AS citations_received,
       row_number() OVER (
           PARTITION BY forth.citer ORDER BY forth.n + back.n DESC, forth.cited
       )::INT AS suggestion_rank
FROM cites forth
JOIN cites back ON back.citer = forth.cited AND back.cited = forth.citer
ANTI JOIN (SELECT a.name AS one, b.name AS other FROM wrote a JOIN wrote b USING (id))
    ON one = forth.citer AND other = forth.cited
QUALIFY suggestion_rank <= 10
