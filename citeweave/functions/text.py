"""Text tokenisation and normalisation.

*Tokens* are raw: they keep case, punctuation and empty strings. *Terms*, author *names* and journal
*keys* are normalised so that spelling variants compare equal.
"""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName, bind_once

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"
TERM_PATTERN = r"[\p{L}\p{Nd}]+"

# Spark MLlib's default English stop words.
STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
    i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
    they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
    shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
    what's when's where's who's why's would
    """.split())


def word_tokens(text: ColumnOrName) -> Column:
    """Split text on runs of ASCII whitespace. Null text yields an empty array."""
    return _coalesce_to_empty_array(F.split(text, WHITESPACE_PATTERN))


def author_tokens(authors: ColumnOrName) -> Column:
    """Split an author list on commas without trimming. Null text yields an empty array."""
    return _coalesce_to_empty_array(F.split(authors, ","))


def without_stop_words(tokens: ColumnOrName) -> Column:
    """Remove stop words case-insensitively, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~F.lower(token).isin(_stop_word_literals()))


def ngrams(tokens: ColumnOrName, n: int = 2) -> Column:
    """Return space-joined n-grams, or an empty array if there are fewer than ``n`` tokens."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")

    def build_ngrams(items: Column) -> Column:
        start_tokens = F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))
        return F.transform(
            start_tokens,
            lambda token, i: F.concat_ws(
                " ", token, *(items[i + k] for k in range(1, n))
            ),
        )

    return bind_once(tokens, build_ngrams)


def terms(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric terms, removing stop words and keeping duplicates."""
    return without_stop_words(
        _coalesce_to_empty_array(
            F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
        )
    )


def author_names(authors: ColumnOrName) -> Column:
    """Parse an author list into lowercase, trimmed, non-empty names."""
    return F.array_remove(
        F.transform(author_tokens(authors), lambda name: normalize_name(name)), ""
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a journal or author name and trim spaces. Null becomes an empty string."""
    return F.coalesce(F.trim(F.lower(name)), F.lit(""))


def _coalesce_to_empty_array(tokens: Column) -> Column:
    return F.coalesce(tokens, F.array())


@functools.cache
def _stop_word_literals() -> list[Column]:
    return [F.lit(word) for word in STOP_WORDS]
