WITH arcs AS MATERIALIZED (
    SELECT id, neighbour, min(since) AS since
    FROM (
        SELECT id, neighbour, -1e30 AS since FROM ${link_arcs}
        UNION ALL
        SELECT unnest([src, dst]), unnest([dst, src]), epoch_us(received_at)
        FROM pair_reports
        WHERE label = 1 AND src <> dst
    )
    GROUP BY ALL
)
SELECT report_id, src, dst, label,
       (SELECT count(*) FROM arcs WHERE id = src AND neighbour <> dst AND since < now) degree_from,
       (SELECT count(*) FROM arcs WHERE id = dst AND neighbour <> src AND since < now) degree_to,
       (
           SELECT count(*) FROM arcs a JOIN arcs b USING (neighbour)
           WHERE a.id = src AND b.id = dst AND a.since < now AND b.since < now
       ) AS shared_neighbours,
       EXISTS (FROM arcs WHERE id = src AND neighbour = dst AND since < now) AS already_linked
FROM (SELECT DISTINCT report_id, src, dst, label, epoch_us(received_at) AS now FROM pair_reports)
