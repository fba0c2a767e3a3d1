SELECT src, dst, label, observed_at, report_id,
       count(*) OVER (PARTITION BY src, dst) AS report_count
FROM (SELECT DISTINCT * FROM pair_reports WHERE label IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY observed_at DESC, report_id DESC) = 1
