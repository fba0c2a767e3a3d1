SELECT id, kept[1] AS title_words, kept[2] AS authors_words, kept[3] AS journal_words,
       kept[4] AS abstract_words
FROM ${tokenized_papers}
