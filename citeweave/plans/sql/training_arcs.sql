-- Every edge of the graph of training links in both directions.
SELECT DISTINCT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbour
FROM ${split_pairs}
WHERE training AND label = 1 AND src <> dst
