SELECT *
FROM ${link_features}
WHERE src IN (SELECT id FROM ${limit_nodes}) AND dst IN (SELECT id FROM ${limit_nodes})
