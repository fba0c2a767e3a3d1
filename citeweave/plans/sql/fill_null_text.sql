SELECT * REPLACE (
    coalesce(authors, '') AS authors,
    coalesce(journal, '') AS journal,
    coalesce(abstract, '') AS abstract
)
FROM papers
