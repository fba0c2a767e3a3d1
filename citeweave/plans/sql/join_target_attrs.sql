SELECT src, dst, label, pub_year AS year_to, title AS title_to, authors AS authors_to,
       journal AS journal_to, abstract AS abstract_to
FROM labeled_pairs
JOIN papers ON id = dst
