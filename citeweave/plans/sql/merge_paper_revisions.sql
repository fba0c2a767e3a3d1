SELECT *, NULL::BIGINT AS revision_id FROM main.papers ANTI JOIN paper_revisions USING (id)
UNION ALL
SELECT id, pub_year, title, authors, journal, abstract, revision_id
FROM paper_revisions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND NOT withdrawn
