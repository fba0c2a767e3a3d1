WITH links AS ${citation_links}, lists AS (
    SELECT src, dst,
           (SELECT coalesce(list(l.dst), []) FROM links l WHERE l.src = c.src) AS src_out,
           (SELECT coalesce(list(l.src), []) FROM links l WHERE l.dst = c.src) AS src_in,
           (SELECT coalesce(list(l.dst), []) FROM links l WHERE l.src = c.dst) AS dst_out,
           (SELECT coalesce(list(l.src), []) FROM links l WHERE l.dst = c.dst) AS dst_in
    FROM (SELECT DISTINCT src, dst FROM candidate_pairs) c
)
SELECT src, dst, len(src_out) AS src_references, len(dst_in) AS dst_citers,
       len(list_intersect(src_out, dst_out)) AS shared_references,
       len(list_intersect(src_in, dst_in)) AS shared_citers,
       len(list_intersect(src_out, dst_in)) AS two_step_paths,
       list_contains(dst_out, src) AS reverse_link
FROM lists
