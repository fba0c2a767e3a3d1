"""PII entity types and their patterns, validators, gazetteers and context keywords.

Patterns are Java regular expressions. Their quantifiers are possessive and start matching only at
the beginning of a run, so matching takes linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AT_SIGN = "@"
DIGIT = "[0-9]"
ANYTHING = ""
NOTHING = "^(?!)"


@dataclass(frozen=True)
class RuleBasedEntityType:
    """An entity type for which every match of ``pattern`` that passes ``is_valid`` is PII.

    ``clue`` is a prefilter regex that must be found in every match.
    """

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


@dataclass(frozen=True)
class RegexLabeller:
    """Votes yes if the ``yes`` regex matches, else no if ``no`` matches, and otherwise abstains."""

    yes: str = NOTHING
    no: str = NOTHING


@dataclass(frozen=True)
class LearnedEntityType:
    """An entity type whose ``pattern`` matches are candidates that three labellers vote on.

    ``regex`` and ``gazetteer`` are applied to the match, and ``context`` to the preceding text.
    """

    name: str
    clue: str
    pattern: str
    regex: RegexLabeller
    gazetteer: RegexLabeller
    context: RegexLabeller


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


def _preceded_by_pattern(words: str, max_gap: int = 20) -> str:
    """Build a regex matching any of ``words`` within ``max_gap`` characters of the input's end."""
    return rf"{_any_word_pattern(words)}(?s:.){{0,{max_gap}}}\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    has_valid_checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), has_valid_checksum
    ).otherwise(False)


IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

RULE_BASED_ENTITY_TYPES = (
    RuleBasedEntityType(
        "email",
        AT_SIGN,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    RuleBasedEntityType(
        "ip",
        DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            rf"^(?>{IPV4_OCTET_PATTERN}\.){{3}}{IPV4_OCTET_PATTERN}$"
        ),
    ),
    RuleBasedEntityType("card", DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    RuleBasedEntityType(
        "phone",
        DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María
    Marie Mary Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Hoffmann
    Johnson Jones Laurent Leroy López Martin Martínez Meyer Miller Moreau Müller Pérez Petit
    Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Wagner Weber Williams Wilson
"""
# Capitalised words that indicate a location, organisation or document rather than a person.
NON_NAME_WORDS = """
    Avenue Bank City College Company Corporation County Department East Foundation General Inc
    Institute International Lake Licence License Limited National New North Public Republic River
    Road Saint San School Society South State States Street The United University Version West
"""
# Titles and salutations that directly precede a person's name.
HONORIFICS = "dear doctor dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Way"
)
MONTHS = "January February March April May June July August September October November December"
# Keywords that precede non-personal identifiers, such as order numbers.
IDENTIFIER_KEYWORDS = (
    "doi invoice isbn item model order part product ref serial sku ticket version"
)

LEARNED_ENTITY_TYPES = (
    LearnedEntityType(
        "name",
        ANYTHING,
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}++(?= \p{{Lu}})(?<!{_any_word_pattern(HONORIFICS)})"
        r"(?: \p{Lu}\p{Ll}++){1,3}",
        regex=RegexLabeller(
            yes=r"\p{Ll}{3}(?:escu|mann|ova|ski|sson)$", no=r"(?:ly|ment|tion)\b"
        ),
        gazetteer=RegexLabeller(
            yes=rf"^(?!.*{_any_word_pattern(NON_NAME_WORDS)}).*(?:{_any_word_pattern(GIVEN_NAMES)} | {_any_word_pattern(SURNAMES)})",
            no=ANYTHING,
        ),
        context=RegexLabeller(
            yes=_preceded_by_pattern(f"{HONORIFICS} regards signed sincerely", 2)
            + "|"
            + _preceded_by_pattern("name nombre", 4),
            no=_preceded_by_pattern("a an in of the", 1),
        ),
    ),
    LearnedEntityType(
        "secret",
        DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        regex=RegexLabeller(
            yes=r"^(?=.*[a-z])(?=.*[0-9][A-Z])", no=r"^(?:[^_-]*+[_-]){4}|[a-z]{12}"
        ),
        gazetteer=RegexLabeller(
            yes=r"^(?:AIza|AKIA|ASIA|eyJ|gh[opsu]_|glpat-|[ps]k[_-]|xox[abp]-)",
            no=r"(?i)dummy|example|placeholder|x{6}|0{8}",
        ),
        context=RegexLabeller(
            yes=_preceded_by_pattern(
                "apikey auth bearer credential key passwd password secret token", 8
            ),
            no=_preceded_by_pattern(
                "checksum commit digest hash http https md5 revision sha uuid"
            ),
        ),
    ),
    LearnedEntityType(
        "local_phone",
        DIGIT,
        r"(?=[(0-9])(?<![\w(+.-])(?<![0-9] )"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        regex=RegexLabeller(yes=r"^\([2-9]|^[2-9]..([.-])...\1", no=r"^\(?[01]"),
        gazetteer=RegexLabeller(no=r"^\(?8(?:00|33|44|55|66|77|88)"),
        context=RegexLabeller(
            yes=_preceded_by_pattern(
                "call cell fax mobile phone tel telefon telephone teléfono téléphone"
            ),
            no=_preceded_by_pattern(IDENTIFIER_KEYWORDS),
        ),
    ),
    LearnedEntityType(
        "national_id",
        DIGIT,
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=RegexLabeller(yes=r"^(?!000|666|9)...-(?!00)..-(?!0000)", no=ANYTHING),
        gazetteer=RegexLabeller(no="123-45-6789|111-11-1111"),
        context=RegexLabeller(
            yes=_preceded_by_pattern("security ssn taxpayer"),
            no=_preceded_by_pattern(IDENTIFIER_KEYWORDS),
        ),
    ),
    LearnedEntityType(
        "address",
        DIGIT,
        r"[0-9](?<![\w.,:/-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}",
        regex=RegexLabeller(no=rf"^0|{_any_word_pattern(MONTHS)}"),
        gazetteer=RegexLabeller(
            yes=rf" \S++ .*{_any_word_pattern(STREET_TYPES)}", no=ANYTHING
        ),
        context=RegexLabeller(
            yes=_preceded_by_pattern("address lives living located resides ship"),
            no=_preceded_by_pattern(
                "chapter copyright figure page section table volume", 2
            ),
        ),
    ),
)
