"""Detect leaked credentials by known formats and by the guess cost of values in credential contexts.

Fixed formats miss most passwords: short ones, those with symbols, and those in URLs, command lines or prose. These
contexts also contain many placeholders, such as "your_password_here" or "xxxxxxxx". Unlike real secrets, placeholders
decompose into easily guessed patterns, so the guess cost distinguishes them. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyforge.llm.guess_cost import COMMON_WORDS, SEGMENT_BITS, GuessCostEstimator
from tallyforge.llm.texts import chunked_udf, replace_spans, sanitize_text

# Formats reported regardless of guess cost. A finding spans the value, not the name it is assigned to.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
MIN_VALUE_LENGTH = 8
HEURISTIC_KIND = "credential"
MIN_BITS = 20.0

_NAME_PATTERN = r"(?i:pass(?:word|wd|wort|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|secret|private)[_ -]?key)"
_VALUE_PATTERN = (
    r"""(?:"([^"\s][^"\n]*)"|'([^'\s][^'\n]*)'|["']?([^\s"'`]*[^\s"'`,;.]))"""
)
# Contexts where credentials appear. An unquoted value in prose must contain a digit, or any next word would match.
CONTEXT_PATTERNS = (
    rf"""(?:\b|_){_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"""(?:Password|Secret|Token|ApiKey)["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"--{_NAME_PATTERN} +{_VALUE_PATTERN}",
    rf"""\b{_NAME_PATTERN} (?:is|was):? (?:"([^"\s]+)"|'([^'\s]+)'|([^\s0-9]*[0-9](?:\S*[^\s,;.])?))""",
    r"://[^\s:/@]*:([^\s/@]+)@",
    r"(?i:authorization): *(?i:bearer|basic) +([A-Za-z0-9+/_.~=-]+)",
    rf"(?i:identified by) +{_VALUE_PATTERN}",
)

_KINDS = [*SECRET_PATTERNS, HEURISTIC_KIND]
# Templates, variables and function calls reference a secret without exposing it.
_PLACEHOLDER_PATTERN = re.compile(
    r"[$%]?[{(<\[].*[})>\]]s?|\$[A-Z_]+|[A-Za-z_][\w.]*[(\[](?:[\w.]*[)\]])?"
)
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, bits: double, patterns: array<string>,"
    " match_start: bigint>>"
)


def _find_value_spans(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, int, int, int, str]]:
    """Yield (row, match start, value start, value end, value) for each leftmost, non-overlapping match."""
    regex = re.compile(pattern, re.ASCII)
    # Prefilter with Arrow, whose regex engine rejects non-matching texts much faster than Python's.
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in regex.finditer(texts[row].as_py()):
            yield row, match.start(), *match.span(match.lastindex), match[
                match.lastindex
            ]


def _scan(
    texts: pa.Array, estimator: GuessCostEstimator, min_bits: float
) -> list[list[tuple]]:
    findings = [{} for _ in range(len(texts))]

    def score_value(value: str) -> tuple[float, list[str]]:
        segments = estimator.segments(value)
        patterns = {
            segment.pattern
            for segment in segments
            if value[segment.start : segment.end].strip(" _-.")
        }
        return sum(segment.bits + SEGMENT_BITS for segment in segments), sorted(
            patterns
        )

    for kind, pattern in SECRET_PATTERNS.items():
        for row, match_start, start, end, value in _find_value_spans(texts, pattern):
            if len(value) >= MIN_VALUE_LENGTH:
                findings[row][start, _KINDS.index(kind), end] = (
                    kind,
                    start,
                    end,
                    *score_value(value),
                    match_start,
                )
    for pattern in CONTEXT_PATTERNS:
        for row, _, start, end, value in _find_value_spans(texts, pattern):
            if _PLACEHOLDER_PATTERN.fullmatch(value) or any(
                (start, kind, end) in findings[row] for kind in range(len(_KINDS))
            ):
                continue
            bits, patterns = score_value(value)
            if bits >= min_bits and patterns != ["word"]:
                findings[row][start, _KINDS.index(HEURISTIC_KIND), end] = (
                    HEURISTIC_KIND,
                    start,
                    end,
                    bits,
                    patterns,
                    start,
                )
    return [
        [row_findings[key] for key in sorted(row_findings)] for row_findings in findings
    ]


def find_secrets(
    documents: DataFrame,
    min_bits: float = MIN_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Add a `secrets` column with each finding's `kind`, `start` and exclusive `end` in code points.

    Matches of `SECRET_PATTERNS` are reported regardless of guess cost. A value matched by `CONTEXT_PATTERNS` is
    reported as "credential" if its guess cost is at least `min_bits` and it does not consist solely of `words`. Each
    finding includes its cost in `bits` and the `patterns` of its lowest-cost segmentation, but never the value itself.
    Findings are sorted by start, then kind, and may overlap.

    `start` is the offset of the value, which is the part that gets redacted. `match_start` is the offset of the name
    for kind "assign", and equals `start` for all other kinds.

    Each row is scanned independently and in full, so duplicate rows get identical results. Null and empty texts have
    no findings.
    """
    estimator = GuessCostEstimator(words)
    scan_udf = chunked_udf(
        lambda texts: _scan(texts, estimator, min_bits), _FINDINGS_TYPE
    )
    return documents.withColumn("secrets", scan_udf(sanitize_text()))


def redact_secrets(scanned_df: DataFrame, marker: str = "[{kind}]") -> DataFrame:
    """Add a `clean_text` column to the output of `find_secrets`, with each finding replaced by `marker`."""
    return scanned_df.withColumn(
        "clean_text", replace_spans(sanitize_text(), col("secrets"), marker)
    )
