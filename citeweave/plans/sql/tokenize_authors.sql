SELECT id, words[2] AS authors_words FROM ${tokenized_papers}
