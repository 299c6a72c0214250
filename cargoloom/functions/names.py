"""Normalize place names so that minor spelling variants match."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_UNICODE_RANGES = (range(0xC0, 0x250), range(0x1E00, 0x1F00))
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for block in _LATIN_UNICODE_RANGES
    for letter in map(chr, block)
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def repair_encoding(name: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1. Other text is left unchanged."""
    as_utf8 = F.try_validate_utf8(F.encode(name, "ISO-8859-1"))
    return F.coalesce(F.when(name.rlike(r"\A[\x00-\xFF]*+\z"), as_utf8), name)


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and keep only letters and digits, with single spaces between words."""
    lowercased = F.lower(repair_encoding(name))
    unaccented = F.translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    stripped = F.regexp_replace(unaccented, r"[\p{InCombiningDiacriticalMarks}'’]", "")
    return F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}]+", " "))


def single_deletion_hashes(key: Column) -> Column:
    """Return the distinct hashes of all single-character deletions of `key`."""
    positions = F.sequence(F.lit(1), F.length(key))
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(key, F.lit(""), pos, 1))
        )
    )
