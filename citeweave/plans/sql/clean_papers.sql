SELECT id, pub_year, title,
       coalesce(nullif(authors, ''), title) AS authors,
       coalesce(nullif(journal, ''), title) AS journal,
       coalesce(nullif(abstract, ''), title) AS abstract
FROM papers
