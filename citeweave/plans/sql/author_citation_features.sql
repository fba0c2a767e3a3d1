WITH wrote AS MATERIALIZED (
    SELECT id, unnest(author_names) AS name FROM ${paper_sets}
), cited AS (
    SELECT id, name, dst FROM wrote JOIN ${citation_links} ON src = id
), per_author AS (
    SELECT c.src, c.dst, wrote.name, count(cited.id) AS citations
    FROM (SELECT DISTINCT src, dst FROM candidate_pairs) c
    LEFT JOIN wrote ON wrote.id = c.src
    LEFT JOIN cited ON cited.name = wrote.name AND cited.dst = c.dst AND cited.id <> c.src
    GROUP BY ALL
)
SELECT src, dst, count(name)::INT AS src_authors,
       (count(*) FILTER (citations > 0))::INT AS citing_authors,
       sum(citations)::BIGINT AS author_citations
FROM per_author
GROUP BY src, dst
