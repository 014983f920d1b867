"""Statistical tests of whether a string could have been drawn uniformly from its encoding's alphabet."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase

# Alphabets commonly used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed": _ALPHANUMERIC + "+/-_",
}

_SYMBOL_CLASSES = str.maketrans(
    ALPHABETS["mixed"], "0" * 10 + "A" * 26 + "a" * 26 + "0" * 4
)


def infer_encoding(token: str) -> str:
    """Return the name of the smallest alphabet that contains every symbol in ``token``."""
    symbols = set(token)
    return next(
        name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)
    )


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the probability that a chi-squared variable exceeds ``statistic`` (the survival function)."""
    half_statistic = statistic / 2
    if half_statistic <= 0:
        return 1.0
    tail = math.erfc(math.sqrt(half_statistic)) if degrees_of_freedom % 2 else 0.0
    for shape in range(degrees_of_freedom % 2, degrees_of_freedom, 2):
        tail += math.exp(
            shape / 2 * math.log(half_statistic)
            - half_statistic
            - math.lgamma(shape / 2 + 1)
        )
    return min(1.0, tail)


def uniformity_p(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test that symbol frequencies in ``token`` match those in ``alphabet``."""
    weights = Counter(alphabet)
    scale = len(alphabet) / len(token)
    statistic = sum(
        count**2 * scale / weights[symbol] for symbol, count in Counter(token).items()
    ) - len(token)
    return chi_squared_tail(statistic, len(weights) - 1)


def runs_p(values: Sequence[float]) -> float:
    """Return the p-value of a two-sided runs test. In a random string, each step changes sign with probability 1/2."""
    num_pairs = len(values) - 1
    sign_changes = sum((a > 0) != (b > 0) for a, b in pairwise(values))
    return math.erfc(
        max(0, abs(2 * sign_changes - num_pairs) - 1) / math.sqrt(2 * num_pairs)
    )


def serial_correlation_p(values: Sequence[float]) -> float:
    """Return the p-value of a two-sided test for lag-1 autocorrelation. Assumes values are symmetric around 0."""
    products = [a * b for a, b in pairwise(values)]
    return math.erfc(
        abs(sum(products)) / math.sqrt(2 * sum(product**2 for product in products))
    )


def combined_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected minimum p-value of all tests. It is small for words, names, counters and padding.

    Uniformity is tested on individual symbols and again on character classes (uppercase, lowercase, other),
    which has more power on short strings.
    """
    alphabet = ALPHABETS[encoding]
    centered_values = [
        alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token
    ]
    p_values = (
        uniformity_p(token, alphabet),
        uniformity_p(
            token.translate(_SYMBOL_CLASSES), alphabet.translate(_SYMBOL_CLASSES)
        ),
        runs_p(centered_values),
        serial_correlation_p(centered_values),
    )
    return min(1.0, len(p_values) * min(p_values))


def benjamini_hochberg(p_value_counts: Mapping[float, int], rate: float) -> float:
    """Return the largest p-value in the histogram that is significant at this false discovery ``rate``, or 0 if none."""
    total = sum(p_value_counts.values())
    rank = 0
    cutoff = 0.0
    for p_value, count in sorted(p_value_counts.items()):
        rank += count
        if p_value <= rate * rank / total:
            cutoff = p_value
    return cutoff
