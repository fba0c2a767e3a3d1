WITH arcs AS ${link_arcs}
SELECT * FROM ${ranked_suggestions} WHERE suggestion_rank <= 10
