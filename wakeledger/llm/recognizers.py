"""PII recognizers: the regex pattern, validator and context words for each kind.

The patterns use possessive quantifiers and lookbehinds to avoid retrying inside a failed run. They
match the same text as the naive patterns, but in linear time and without deep recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    conv,
    forall,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    translate,
    when,
)

from wakeledger.llm.expressions import let

DIGITS = "0123456789"

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` is a Java regex that must not match the empty string. ``confirms`` validates each
    match, and ``score`` is the base score of a valid one. ``needs`` is an optional prefilter: every
    valid match contains one of its characters, so texts without any skip the regex. ``supporting``
    and ``opposing`` list lower-case context words that raise or lower the score.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str
    confirms: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = ""


def passes_luhn(digits: Column) -> Column:
    """Return whether a non-empty digit string ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = translate(digit, DIGITS, "0246813579")
        return when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN of upper-case letters, digits and spaces has valid check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(translate(iban, " ", ""), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6_address(match: Column) -> Column:
    """Accept eight groups, or fewer with one ``::``; reject code like ``1::2`` or ``add::face``."""
    is_compressed = match.rlike("^([^:]+(:[^:]+)*)?::([^:]+(:[^:]+)*)?$")
    is_plausible = (regexp_count(match, lit("[^:]+")) < 8) & match.rlike(
        "(?=[^:]{3})[^:]*[0-9]"
    )
    return match.rlike("^[^:]+(:[^:]+){7}$") | (is_compressed & is_plausible)


def _looks_random(match: Column) -> Column:
    """Check for frequent letter/digit transitions, which names, numbers and placeholders lack."""
    transitions = regexp_count(
        match, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z]{2})")
    )
    distinct_chars = size(array_distinct(split(match, "")))
    return match.rlike("[0-9]") & (transitions >= 3) & (distinct_chars >= 8)


def _build_iban_pattern() -> str:
    alternatives = "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return f"(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?:{alternatives})(?![A-Za-z0-9])"


# The first six are high-confidence and are reported even with opposing context words. The rest
# resemble ordinary numbers or hashes, so they are reported only near a supporting word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.75,
        supporting="contact correo courriel email mail write",
        opposing="git noreply ssh",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        score=0.75,
        supporting="address client host ip login server",
        opposing="build release section version",
        confirms=_has_valid_octets,
        needs=DIGITS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.75,
        supporting="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        opposing="invoice isbn order serial tracking",
        confirms=_is_card_number,
        needs=DIGITS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.75,
        supporting="call fax mobile phone tel telefon telephone teléfono téléphone",
        opposing="balance sum total",
        confirms=lambda match: F.length(_extract_digits(match)).between(9, 15),
        needs="+",
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        score=0.75,
        supporting="account bank compte cuenta iban konto transfer",
        opposing="serial tracking",
        confirms=passes_mod_97,
        needs=DIGITS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,8}+(?![\w:])",
        score=0.75,
        supporting="address client host ip ipv login server",
        opposing="checksum fingerprint",
        confirms=_is_ipv6_address,
        needs=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.25,
        supporting="security social ssn taxpayer",
        opposing="invoice order part",
        confirms=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.25,
        supporting="call fax mobile phone tel telephone",
        opposing="invoice order part",
        needs="-",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
        score=0.25,
        supporting="accesstoken apikey bearer credential key passwd password secret token",
        opposing="checksum commit digest public",
        confirms=_looks_random,
        needs=DIGITS,
    ),
)
