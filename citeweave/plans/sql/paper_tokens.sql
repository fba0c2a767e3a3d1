SELECT id, unnest(['title', 'authors', 'journal', 'abstract']) AS field, unnest(words) AS words,
       unnest(kept) AS kept_words, unnest(bigrams) AS bigrams
FROM ${tokenized_papers}
