SELECT *, if(md5('42:' || src || ':' || dst)[1:8] < 'b3333333', 'train', 'test') AS split_name
FROM ${link_features}
