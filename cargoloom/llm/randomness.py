"""A battery of tests that tells randomly drawn tokens from written ones, in SQL functions alone.

A token's encoding is inferred from its characters. Three tests then measure how far it departs from
independent, uniform draws of that alphabet, each as a statistic that is about standard normal for such draws.

Passing them proves little for a short token, so the null hypothesis is that the token was written. The
squared departures of words, names and paths grow with their length, and the p-value is the chance that
a written token of this length would depart as little as this one. Writing repeats symbols and makes long
runs, so those two tests can be made one-sided: a key that somebody typed at random errs the other way.
"""

import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.llm.columns import let, total

# Each encoding's alphabet as classes of characters, the smaller alphabets first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/", digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_", digits, ascii_uppercase, ascii_lowercase),
}
# The least that a character of a written token adds to the sum of the squared statistics.
NATURAL_TEXT_DEVIATION = 0.7

_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def randomness_tests(token: Column, one_sided: bool = False) -> Column:
    """A token's `encoding`, its statistics `uniformity`, `runs` and `serial`, and its `p_value`.

    The token needs two characters. If no encoding holds it, the p-value is 1 and the rest is null.
    With `one_sided`, too few repeats and too short runs do not count as departures in the p-value.
    """
    size = F.length(token).cast("double")

    def measure(encoding: Column) -> Column:
        return F.struct(
            encoding["name"].alias("encoding"),
            _uniformity_statistic(token, size, encoding["alphabet"]).alias(
                "uniformity"
            ),
            _runs_statistic(
                token, size, encoding["two_alike"], encoding["three_alike"]
            ).alias("runs"),
            _serial_correlation(token, size, encoding["alphabet"]).alias("serial"),
        )

    def judge(tests: Column) -> Column:
        uniformity = tests["uniformity"]
        runs = tests["runs"]
        if one_sided:
            uniformity = F.greatest(uniformity, F.lit(0))
            runs = F.least(runs, F.lit(0))
        # The root of a noncentral chi-squared value with three degrees of freedom is close to normal.
        departure = F.sqrt(uniformity**2 + runs**2 + tests["serial"] ** 2)
        p_value = let(
            departure - F.sqrt(NATURAL_TEXT_DEVIATION * size + 2), _normal_cdf
        )
        return tests.withField("p_value", F.coalesce(p_value, F.lit(1.0)))

    return let(let(_infer_encoding(token), measure), judge)


def select_random_candidates(candidates: Column, false_discovery_rate: float) -> Column:
    """Those of an array of structs with a `text` and a `p_value` that count as random.

    This is the weighted procedure of Benjamini and Hochberg (Genovese, Roeder and Wasserman, 2006). Each
    candidate's share of the error rate follows the logarithm of its length.
    """

    def weight(candidate: Column) -> Column:
        return F.log(F.length(candidate["text"]))

    def weighted(candidate: Column) -> Column:
        return candidate["p_value"] / weight(candidate)

    def step_up(all_weights: Column) -> Column:
        ascending = F.array_sort(F.transform(candidates, weighted))
        return F.array_max(
            F.filter(
                ascending,
                lambda p, rank: p * all_weights <= (rank + 1) * false_discovery_rate,
            )
        )

    threshold = let(total(F.transform(candidates, weight)), step_up)
    return let(
        threshold,
        lambda highest: F.filter(
            candidates, lambda candidate: weighted(candidate) <= highest
        ),
    )


def _infer_encoding(token: Column) -> Column:
    """The first encoding that holds the token. One with letters of a single case must show a digit, unlike a word."""

    def otherwise_this(later: Column, name: str) -> Column:
        alphabet = "".join(ENCODINGS[name])
        shares = [len(members) / len(alphabet) for members in ENCODINGS[name]]
        shows_digit = "(?=.*[0-9])" if len(shares) == 2 else ""
        traits = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(share**2 for share in shares)).alias("two_alike"),
            F.lit(sum(share**3 for share in shares)).alias("three_alike"),
        )
        return F.when(
            token.rlike(rf"^{shows_digit}[{re.escape(alphabet)}]++\z"), traits
        ).otherwise(later)

    return reduce(otherwise_this, reversed(ENCODINGS), F.lit(None))


def _uniformity_statistic(token: Column, size: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared value of the symbol counts, made normal by Fisher's square root."""
    symbols = F.length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda one: (size - F.octet_length(F.replace(token, one))) ** 2,
    )
    chi_squared = total(squares) * symbols / size - size
    return F.sqrt(2 * chi_squared) - F.sqrt(2 * symbols - 3)


def _runs_statistic(
    token: Column, size: Column, two_alike: Column, three_alike: Column
) -> Column:
    """The number of runs of one class of characters, against its exact mean and variance."""
    variance = (size - 1) * two_alike * (1 - two_alike) + 2 * (size - 2) * (
        three_alike - two_alike**2
    )
    return (
        F.regexp_count(token, F.lit(_RUN_PATTERN)) - 1 - (size - 1) * (1 - two_alike)
    ) / F.sqrt(variance)


def _serial_correlation(token: Column, size: Column, alphabet: Column) -> Column:
    """The correlation of each symbol's place in the alphabet with that of the next, times the root of their number."""
    symbols = F.length(alphabet)

    def centred(letters: Column, at: Column) -> Column:
        return (
            F.position(F.substr(letters, at, F.lit(1)).cast("string"), alphabet)
            - (symbols + 1) / 2
        )

    def products(letters: Column) -> Column:
        places = F.sequence(F.lit(2), F.length(letters))
        return F.aggregate(
            places,
            F.lit(0.0),
            lambda sum_, at: sum_ + centred(letters, at - 1) * centred(letters, at),
        )

    # Bytes are picked by their place at once, so even a huge token is never split into an array of strings.
    return (
        let(token.cast("binary"), products) * 12 / (symbols**2 - 1) / F.sqrt(size - 1)
    )


def _normal_cdf(value: Column) -> Column:
    """By the formula of Börjesson and Sundberg (1979), which is within 0.3% even far out in the tail."""
    distance = F.abs(value)
    tail = (
        F.exp(-(value**2) / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * distance + 0.339 * F.sqrt(value**2 + 5.51))
    )
    return F.when(value < 0, tail).otherwise(1 - tail)
