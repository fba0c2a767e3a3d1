SELECT * REPLACE (coalesce(nullif(journal, ''), title) AS journal) FROM papers
