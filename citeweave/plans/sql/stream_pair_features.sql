WITH wanted AS (SELECT DISTINCT report_id, src, dst, label FROM pair_reports)
SELECT * FROM ${features_of_wanted}
