WITH scored AS (
    SELECT label, common_neighbours AS score FROM ${common_neighbours} WHERE label IN (0, 1)
), outcomes AS (
    SELECT threshold,
           count(*) FILTER (label = 1 AND score >= threshold) AS tp,
           count(*) FILTER (label = 0 AND score >= threshold) AS fp,
           count(*) FILTER (label = 1 AND score < threshold) AS fn,
           2 * tp / (2 * tp + fp + fn) AS f1
    FROM (SELECT DISTINCT score AS threshold FROM scored), scored
    GROUP BY threshold
)
SELECT threshold, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tp / (tp + fp) AS link_precision, tp / nullif(tp + fn, 0) AS link_recall, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best
FROM outcomes
