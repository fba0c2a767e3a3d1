-- Every edge of the link graph in both directions.
SELECT DISTINCT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbour FROM ${citation_links}
