-- The distinct names and terms of each id, over all its rows.
SELECT id, list_distinct(flatten(list(COLUMNS(* EXCLUDE (id, abstract)))))
FROM ${paper_terms}
GROUP BY id
