-- The labelled pairs with their side of the split.
SELECT *, md5('42:' || src || ':' || dst) < 'b3333333' AS training FROM labeled_pairs
