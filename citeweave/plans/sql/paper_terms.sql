-- The normalised names and terms of each paper row that has an id.
SELECT id, abstract,
       [piece FOR piece IN [trim(raw, ' ') FOR raw IN string_split(lower(authors), ',')]
        IF piece <> ''] AS author_names,
       [piece FOR piece IN [trim(lower(journal), ' ')] IF piece <> ''] AS journals,
       [term FOR term IN regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')
        IF NOT list_contains(${stop_words}, term)] AS title_terms,
       [term FOR term IN regexp_extract_all(lower(abstract), '[\p{L}\p{Nd}]+')
        IF NOT list_contains(${stop_words}, term)] AS abstract_terms
FROM papers
WHERE id IS NOT NULL
