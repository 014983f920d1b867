"""Secret detection and redaction using known patterns and statistical randomness tests.

Every long run of key characters is a candidate, with the null hypothesis that it is random. Rejection
cutoffs are fitted over the whole corpus with the Benjamini-Hochberg procedure, which bounds the expected
fraction of unflagged candidates that are actually random. The tests have less power on short strings, so
the false discovery rate is controlled separately per encoding and power-of-two length bucket (octave).
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    transform,
)

from playfactor.llm.batches import iter_text_slices
from playfactor.llm.frames import text_or_empty
from playfactor.llm.randomness import (
    combined_p_value,
    benjamini_hochberg,
    infer_encoding,
)


class Rule(NamedTuple):
    """A detection rule: a match of ``pattern`` is a secret if its ``group`` has at least ``shortest`` characters."""

    pattern: str
    group: int
    shortest: int
    hint: str  # RE2 prefilter used to skip texts. It must match every text in which the rule finds a secret.


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
        hint=r"(?i)passw|secret|token|api_?key",
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", group=0, shortest=16, hint="AKIA"),
    "hex": Rule(r"[0-9a-f]{32,}", group=0, shortest=32, hint=r"[0-9a-f]{32}"),
}
RANDOM = "random"
KINDS = [*RULES, RANDOM]

_CANDIDATE_RULE = Rule(
    r"[A-Za-z0-9+/_-]{20,}", group=0, shortest=20, hint=r"[A-Za-z0-9+/_-]{20}"
)

# P-values are rounded up to a log-scale grid to bound the size of the histogram collected on the driver.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Maps (encoding, length bucket) to the p-value at or below which a string is classified as non-random.
Cutoffs = Mapping[tuple[str, int], float]


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.01) -> Cutoffs:
    """Test every candidate string in the corpus and fit each group's cutoff from its p-value histogram."""

    def count_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_text_slices(batch["text"] for batch in batches)
        counts = Counter(
            (*group, p_value)
            for texts in slices
            for _, _, group, p_value in _find_candidates(texts)
        )
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                ["encoding", "octave", "p", "n"],
            )

    counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_p_values, "encoding string, octave long, p double, n long"
    )
    histograms = defaultdict(dict)
    for encoding, length_bucket, p_value, count in (
        counts.groupBy("encoding", "octave", "p").sum("n").collect()
    ):
        histograms[encoding, length_bucket][p_value] = count
    return {
        group: benjamini_hochberg(histogram, false_discovery_rate)
        for group, histogram in histograms.items()
    }


def find_secrets(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end)`` in code points, sorted by start and then in ``KINDS`` order.

    Each rule contributes its leftmost non-overlapping matches, regardless of the randomness tests. A ``random``
    span is added unless rule matches fully cover it. Null or empty texts have no spans.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(_scan(texts, cutoffs), _SPANS_TYPE)

    return docs.withColumn("spans", find_spans(text_or_empty()))


def redact_secrets(
    docs: DataFrame, cutoffs: Cutoffs, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping or adjacent spans.

    If an ``n_chars`` column exists, it is updated for redacted rows. Everything else, including null texts, is unchanged.
    """

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            scanned = zip(texts, _scan(texts, cutoffs))
            yield pa.array(
                [
                    _redact(text.as_py(), spans, marker) if spans else None
                    for text, spans in scanned
                ],
                "string",
            )

    redacted_text = redact_texts(text_or_empty())
    updates = {"text": redacted_text, "n_chars": length(redacted_text)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def spans_as_text(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _find_matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    for row in np.flatnonzero(pc.match_substring_regex(texts, rule.hint)):
        for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII):
            if len(match[rule.group]) >= rule.shortest:
                yield row, match


def _find_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, re.Match, tuple[str, int], float]]:
    """Yield the row index, match, group and rounded p-value of each candidate string, skipping plain words."""
    for row, match in _find_matches(texts, _CANDIDATE_RULE):
        token = match[0]
        if not (token.isalpha() and (token.isupper() or token[1:].islower())):
            encoding = infer_encoding(token)
            steps = math.ceil(
                _STEPS_PER_DECADE
                * math.log10(max(_MIN_P_VALUE, combined_p_value(token, encoding)))
            )
            yield row, match, (encoding, len(token).bit_length()), 10 ** (
                steps / _STEPS_PER_DECADE
            )


def _scan(texts: pa.Array, cutoffs: Cutoffs) -> list[list[tuple[str, int, int]]]:
    spans_by_row = [[] for _ in range(len(texts))]
    rule_masks = {}
    for kind, rule in RULES.items():
        for row, match in _find_matches(texts, rule):
            spans_by_row[row].append((kind, *match.span()))
            if row not in rule_masks:
                rule_masks[row] = np.zeros(len(match.string), bool)
            rule_masks[row][slice(*match.span())] = True
    for row, match, group, p_value in _find_candidates(texts):
        if p_value > cutoffs.get(group, 0) and not (
            row in rule_masks and rule_masks[row][slice(*match.span())].all()
        ):
            spans_by_row[row].append((RANDOM, *match.span()))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _redact(text: str, spans: list[tuple[str, int, int]], marker: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*segments, text[cursor:]])
