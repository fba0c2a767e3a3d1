SELECT id, bigrams[1] AS title_ngrams, bigrams[2] AS authors_ngrams, bigrams[3] AS journal_ngrams,
       bigrams[4] AS abstract_ngrams
FROM ${tokenized_papers}
