SELECT id, words[1] AS title_words, words[3] AS journal_words, words[4] AS abstract_words
FROM ${tokenized_papers}
