WITH paper_sets AS MATERIALIZED ${paper_sets}
SELECT src, dst,
       len(list_intersect(a.author_names, b.author_names))::INT AS shared_authors,
       list_has_any(a.journals, b.journals) AS same_journal,
       len(list_intersect(a.title_terms, b.title_terms))
           / greatest(list_unique(a.title_terms || b.title_terms), 1) AS title_term_jaccard,
       len(list_intersect(a.abstract_terms, b.abstract_terms))
           / greatest(list_unique(a.abstract_terms || b.abstract_terms), 1) AS abstract_term_jaccard
FROM (SELECT DISTINCT src, dst FROM labeled_pairs)
JOIN paper_sets a ON a.id = src
JOIN paper_sets b ON b.id = dst
