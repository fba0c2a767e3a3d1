SELECT * REPLACE (
    coalesce(nullif(authors, ''), title) AS authors,
    coalesce(nullif(abstract, ''), title) AS abstract
)
FROM papers
