SELECT dst, make_timestamp(epoch_us(observed_at))::DATE AS observed_day,
       count(DISTINCT report_id) AS report_count, count(DISTINCT src) AS citing_papers
FROM pair_reports
WHERE label = 1 AND src <> dst AND epoch_us(received_at) - epoch_us(observed_at) <= 86400000000
GROUP BY ALL
