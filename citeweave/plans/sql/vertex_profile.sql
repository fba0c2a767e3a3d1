WITH links AS ${citation_links}, arcs AS ${link_arcs}, wanted AS (
    SELECT id AS src, neighbour AS dst FROM arcs
), nearby AS (
    SELECT src AS id, count(*) AS degree, sum(shared_neighbours) AS closed,
           avg(dst_degree) AS mean_neighbour_degree
    FROM ${scores_of_wanted}
    GROUP BY src
)
SELECT id,
       (SELECT count(*) FROM links WHERE src = id) AS out_degree,
       (SELECT count(*) FROM links WHERE dst = id) AS in_degree,
       degree, if(degree < 2, 0, closed / (degree * (degree - 1))) AS clustering,
       mean_neighbour_degree
FROM nearby
