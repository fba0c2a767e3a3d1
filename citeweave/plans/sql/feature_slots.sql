-- The name of each slot of the feature vector.
SELECT unnest(range(10))::INT AS slot,
       unnest([
           'titles_intersection', 'authors_intersection', 'journal_intersection',
           'abstract_intersection', 'time_dist', 'titles_jaccard', 'authors_jaccard',
           'journal_jaccard', 'abstract_jaccard', 'common_neighbours'
       ]) AS feature
