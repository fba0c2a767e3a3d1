-- Cleaned papers with one list entry per text field: title, authors, journal, abstract.
WITH split AS (
    SELECT id, pub_year, [title, authors, journal, abstract] AS texts,
           [
               coalesce(tokens, []) FOR tokens IN [
                   regexp_split_to_array(title, '[ \t\n\x0B\f\r]+'),
                   string_split(authors, ','),
                   regexp_split_to_array(journal, '[ \t\n\x0B\f\r]+'),
                   regexp_split_to_array(abstract, '[ \t\n\x0B\f\r]+')
               ]
           ] AS words
    FROM ${clean_papers}
), filtered AS (
    SELECT *,
           [
               [word FOR word IN tokens IF NOT list_contains(${stop_words}, lower(word))]
               FOR tokens IN words
           ] AS kept
    FROM split
)
SELECT *,
       [[two[1] || ' ' || two[2] FOR two IN list_zip(t, t[2:], true)] FOR t IN kept] AS bigrams
FROM filtered
