SELECT src, dst, label, pub_year AS year_from, title AS title_from, authors AS authors_from,
       journal AS journal_from, abstract AS abstract_from
FROM labeled_pairs
JOIN papers ON id = src
