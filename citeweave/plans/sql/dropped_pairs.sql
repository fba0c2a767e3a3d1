SELECT input_name, src, dst,
       CASE WHEN src_known THEN 'dst' WHEN dst_known THEN 'src' ELSE 'both' END AS missing,
       count(*) AS row_count
FROM ${all_pairs}
WHERE NOT (src_known AND dst_known)
GROUP BY ALL
