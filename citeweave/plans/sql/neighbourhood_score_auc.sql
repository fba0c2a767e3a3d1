WITH arcs AS ${training_arcs}, wanted AS (
    SELECT * FROM ${split_pairs} WHERE NOT training AND src <> dst
), scored AS (
    SELECT label,
           unnest([
               'shared_neighbours', 'jaccard', 'adamic_adar', 'resource_allocation',
               'preferential_attachment'
           ]) AS name,
           round(unnest([
               shared_neighbours, jaccard, adamic_adar, resource_allocation, preferential_attachment
           ]), 9) AS score
    FROM wanted
    JOIN ${scores_of_wanted} USING (src, dst)
)
SELECT name AS score_name, links, non_links, auc FROM ${rank_sum_auc}
