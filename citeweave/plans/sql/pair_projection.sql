SELECT src, dst, label, a.pub_year AS year_from, b.pub_year AS year_to,
       a.title AS title_from, b.title AS title_to,
       a.authors AS authors_from, b.authors AS authors_to,
       a.journal AS journal_from, b.journal AS journal_to,
       a.abstract AS abstract_from, b.abstract AS abstract_to
FROM labeled_pairs
JOIN ${clean_papers} a ON a.id = src
JOIN ${clean_papers} b ON b.id = dst
