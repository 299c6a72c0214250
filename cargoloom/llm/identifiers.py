"""Detect direct personal identifiers (PII): email addresses, IPv4 addresses, payment cards and phone numbers.

The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and
prevent stack overflows on very long runs of letters or digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.llm.columns import total
from cargoloom.llm.spans import Detector


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = total(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    )
    return F.length(_extract_digits(match)).between(13, 19) & (checksum % 10 == 0)


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)


def find_identifiers(text: Column) -> Column:
    """Return the identifier spans with their matched `text`, ordered by kind as in `DETECTORS`, then by start offset."""
    spans = F.concat(*[detector.find(text) for detector in DETECTORS])
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def entity(identifier: Column) -> Column:
    """Return a SHA-256 hash of the identifier's kind and normalised value, ignoring spacing and case."""
    is_numeric = identifier["kind"].isin("card", "phone")
    canonical_value = F.when(is_numeric, _extract_digits(identifier["text"])).otherwise(
        F.lower(identifier["text"])
    )
    return F.sha2(F.concat_ws(":", identifier["kind"], canonical_value), 256)
