-- One row per entry of a neighbour list.
SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbour FROM labeled_pairs
