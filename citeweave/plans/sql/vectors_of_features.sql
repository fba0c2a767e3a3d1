-- The enclosing query's `feature_rows` as vectors, each with whether it is free of nulls.
SELECT src, dst, label,
       [
           titles_intersection, authors_intersection, journal_intersection, abstract_intersection,
           time_dist, titles_jaccard, authors_jaccard, journal_jaccard, abstract_jaccard,
           common_neighbours
       ]::DOUBLE[] AS features,
       list_count(features) = 10 AS complete
FROM feature_rows
