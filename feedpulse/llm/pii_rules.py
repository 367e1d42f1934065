"""PII detection rules: high-precision patterns, candidate patterns and labeling functions.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear-time and
avoid stack overflows, even when the text is a single very long word or number.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from feedpulse.llm.spans import Finder

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date", "address", "name")

# Matches that pass ``is_valid`` are always treated as PII, regardless of labeler votes.
BASE_FINDERS = (
    Finder(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Finder("ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"),
    Finder("card", "digit", r"[0-9](?:[ -]?[0-9])++"),
    Finder("phone", "plus", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Gazetteers: common given names, top-level domains, street types, IBAN country codes, and
# capitalised words that indicate a phrase is not a person's name.
_GIVEN_NAMES = """
    Ahmed Alice Andrea Andreas Andrew Anna Anthony Antonio Barbara Bob Camille Carlos Carmen Charles
    Christopher Claire Daniel David Elizabeth Emily Emma Fatima Francisco George Hans Isabel Ivan
    Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura
    Linda Lisa Lucía Luis Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel
    Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
_TOP_LEVEL_DOMAINS = (
    "at au ca ch co com de edu es eu fr gov info io it net nl org uk us"
)
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_NON_PERSON_WORDS = """
    Airport Avenue Bank Church College Company Foundation Hospital Inc Institute License Ltd Museum
    Park Public Road School Street University Version
"""

# Context cues: words that precede or follow each kind of PII, or that precede non-PII values.
_TITLES = "Dear Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
_CUES_BEFORE = {
    "email": "contact correo courriel e-mail email mail reach write",
    "ip": "address client host ip ipv6 server",
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell contact fax mobile phone reach tel telefon telephone teléfono téléphone",
    "ssn": "security ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
    "address": "address adresse deliver dirección lives resides ship",
}
_CUES_AFTER = {
    "card": "cvc cvv exp expires",
    "phone": "cell ext home mobile work",
    "address": "apartment apt flat suite unit",
    "name": "aged born lives said says wrote",
}
_NEGATIVE_CUES = (
    "build invoice isbn item order part ref serial sku ticket tracking version"
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

# High-recall patterns for candidate PII spans.
CANDIDATE_FINDERS = (
    Finder(
        "email",
        "at",
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++)++",
    ),
    Finder("ip", "colon", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+"),
    Finder(
        "card",
        "digit",
        r"\d(?<!\d\d)\d{3}(?:\d{9,15}+|(?:[ .-]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",
    ),
    Finder(
        "phone",
        "digit",
        r"(?=[\d(+])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])"
        r"(?:\d{3,4}[ .-]?\d{3,4}|\d\d(?:[ .]\d\d){3})(?!\d)",
    ),
    Finder("ssn", "digit", r"\d(?<!\d\d)\d\d[ -]\d\d[ -]\d{4}(?!\d)"),
    Finder("iban", "digit", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?"),
    Finder(
        "birth_date",
        "digit",
        r"\d(?<!\d\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\d)",
    ),
    Finder(
        "address", "digit", rf"\d(?<![\w.-]\d)\d{{0,4}}+(?: {_CAPITALISED}){{2,4}}+"
    ),
    Finder(
        "name",
        "any",
        rf"{_CAPITALISED}(?<!{_any_of(_TITLES + ' Ask Call Contact Hello Hi Thanks')})"
        rf"(?:[ -]{_CAPITALISED})++",
    ),
)


def prefilter_flags(text: Column) -> Column:
    """Return a struct of cheap checks used to skip regex searches that cannot match."""
    return struct(
        (text.contains("@") | text.contains("[at]") | text.contains("at)")).alias("at"),
        text.contains("+").alias("plus"),
        text.contains(":").alias("colon"),
        text.rlike(r"^\D*+\d").alias("digit"),
        lit(True).alias("any"),
    )


def _by_kind(span: Column, checks: Mapping[str, Column]) -> Column:
    """Return the check for the span's kind, or null if there is none."""
    return coalesce(
        *(when(span["kind"] == kind, check) for kind, check in checks.items())
    )


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return (
        aggregate(transform(digits, luhn_term), lit(0), lambda acc, x: acc + x) % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


def is_valid(span: Column) -> Column:
    """Return whether a ``BASE_FINDERS`` match passes validation for its kind."""
    value = span["value"]
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    checks = {
        "email": lit(True),
        "ip": coalesce(octets_in_range, lit(False)),
        "card": length(_digits(value)).between(12, 19) & _passes_luhn(value),
        "phone": length(_digits(value)).between(9, 15),
    }
    return _by_kind(span, checks)


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return coalesce(condition.cast("int") * (if_true - if_false) + if_false, lit(0))


def _strict_form(span: Column) -> Column:
    value = span["value"]
    checks = {
        "email": value.rlike(r"\p{L}{2}$"),
        "ip": value.rlike(r"^(?=.*\d)(?:.*::|(?:\w+:){7})"),
        "card": _passes_luhn(value),
        "phone": value.rlike(r"^[+(0]|^\d{3}([.-])\d{3}\1\d{4}$"),
        "ssn": value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        "iban": _passes_mod_97(value),
    }
    return _vote(_by_kind(span, checks), 1, -1)


def _inside_token(span: Column) -> Column:
    is_embedded = span["before"].rlike(r"(?:[\w/#]|\w[.-])\z") | span["after"].rlike(
        r"^(?:\w|[.,/-]\d)"
    )
    return _vote(is_embedded, -1)


def _known_component(span: Column) -> Column:
    patterns = {
        "email": rf"(?i)\b{_any_of(_TOP_LEVEL_DOMAINS)}$",
        # Issuer prefixes for Visa, Mastercard, American Express and Discover.
        "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        "iban": f"^{_any_of(_IBAN_COUNTRIES)}",
        "address": rf"\p{{Ll}} {_any_of(_STREET_TYPES)}$",
        "name": f"^(?:{_CAPITALISED} )?{_any_of(_GIVEN_NAMES)}[ -]",
    }
    checks = {kind: span["value"].rlike(pattern) for kind, pattern in patterns.items()}
    return _vote(_by_kind(span, checks), 1, -1)


def _known_false_positive(span: Column) -> Column:
    is_placeholder = span["value"].rlike(r"^\D?(\d)(?:\D{0,2}+\1){8,}+$")
    is_non_person = (span["kind"] == "name") & span["value"].rlike(
        rf"\b{_any_of(_NON_PERSON_WORDS)}\b"
    )
    return _vote(is_placeholder | is_non_person, -1)


def _trailing_cue_pattern(words: str) -> str:
    """Build a regex matching text that ends with one of ``words`` plus at most two more words."""
    return rf"(?iuU)\b{_any_of(words)}\b(?:\W++\w++){{0,2}}\W*+\z"


def _cue_before(span: Column) -> Column:
    patterns = {
        kind: _trailing_cue_pattern(words) for kind, words in _CUES_BEFORE.items()
    }
    patterns["name"] = (
        rf"(?iu)\b(?:{_any_of(_TITLES)}\.?|contact|name(?: is|:)|signed by) \z"
    )
    checks = {kind: span["before"].rlike(pattern) for kind, pattern in patterns.items()}
    return _vote(_by_kind(span, checks), 1)


def _cue_after(span: Column) -> Column:
    patterns = {
        kind: rf"(?i)^\W{{1,3}}{_any_of(words)}\b"
        for kind, words in _CUES_AFTER.items()
    }
    checks = {kind: span["after"].rlike(pattern) for kind, pattern in patterns.items()}
    return _vote(_by_kind(span, checks), 1)


def _negative_cue(span: Column) -> Column:
    return _vote(span["before"].rlike(_trailing_cue_pattern(_NEGATIVE_CUES)), -1)


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_strict_form": _strict_form,
    "regex_part_of_a_token": _inside_token,
    "gazetteer_known_part": _known_component,
    "gazetteer_known_impostor": _known_false_positive,
    "context_cue_before": _cue_before,
    "context_cue_after": _cue_after,
    "context_counter_cue": _negative_cue,
}

# Features not used by any labeler; the final classifier learns their weights.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "is_long": lambda span: length(span["value"]) > 24,
    "is_punctuated": lambda span: span["value"].rlike(r"[().-]"),
    "follows_a_label": lambda span: span["before"].rlike(r"[:=] ?\z"),
    "starts_a_sentence": lambda span: span["before"].rlike(r"(?:\n|[.!?] )\z"),
}
