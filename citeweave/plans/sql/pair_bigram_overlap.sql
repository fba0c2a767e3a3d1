WITH wanted AS (SELECT * FROM labeled_pairs)
SELECT src, dst, label,
       coalesce(shared[9], 0)::INT AS title_bigrams,
       coalesce(shared[10], 0)::INT AS authors_bigrams,
       coalesce(shared[11], 0)::INT AS journal_bigrams,
       coalesce(shared[12], 0)::INT AS abstract_bigrams
FROM wanted
JOIN ${paper_comparisons} USING (src, dst)
