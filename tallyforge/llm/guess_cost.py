"""Estimate how hard a value is to guess from its minimum-cost segmentation into patterns that attackers try first.

Based on Wheeler, "Low-Budget Password Strength Estimation" (USENIX Security 2016). Costs are in bits,
the base-2 logarithm of the number of guesses, so segment costs are additive.
"""

import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Well-known weak passwords, then placeholders used for secrets in examples and code, most likely first.
COMMON_WORDS = tuple("""
    password secret token key admin qwerty welcome letmein login root test pass changeme default guest user hello
    monkey dragon master shadow sunshine princess football baseball iloveyou superman summer winter spring autumn
    your my the here example sample dummy fake placeholder redacted hidden removed insert enter replace change me
    none null nil true false undefined empty required optional string value name text input config env var get set
    api access auth client private public new old current temp todo foo bar baz and not for with this that some
    """.split())
# The rows of a QWERTY keyboard, unshifted and shifted. A leading space pads rows that start further right.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# Common leetspeak substitutions for letters.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

SEGMENT_BITS = 1.0
MAX_REPEAT_UNIT_LENGTH = 32
NUM_YEARS = 140

_NORMALIZATION_TABLE = str.maketrans(
    dict(zip(string.ascii_uppercase, string.ascii_lowercase, strict=True))
    | LEET_SUBSTITUTIONS
)
_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1)}
_YEAR = r"(?:19\d\d|20[0-3]\d)"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_PATTERN_BITS = {
    re.compile(rf"(?=({_YEAR}))"): log2(NUM_YEARS),
    re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"): log2(NUM_YEARS * 366),
    re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|\d\d)))"): log2(
        NUM_YEARS * 366
    ),
    re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|\d\d)))"): log2(
        NUM_YEARS * 366
    ),
}
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{MAX_REPEAT_UNIT_LENGTH}}}{lazy_modifier})\1++", re.DOTALL)
    for lazy_modifier in ("?", "")
]


class Segment(NamedTuple):
    """A span of a value, the pattern it matches, and its guess cost under that pattern."""

    pattern: str
    start: int
    end: int
    bits: float


def _character_bits(character: str) -> float:
    if character in string.digits:
        return log2(10)
    if character in " _-.":
        return 2.0
    return log2(26 if character in string.ascii_letters else 33)


def _find_date_segments(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERN_BITS.items():
        yield from (
            Segment("date", *match.span(1), bits) for match in pattern.finditer(value)
        )


def _key_step(one: str, other: str) -> tuple[int, int] | None:
    if one not in _KEY_POSITIONS or other not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = _KEY_POSITIONS[one], _KEY_POSITIONS[other]
    return (
        step
        if (step := (next_row - row, next_column - column)) in _ADJACENT_KEY_OFFSETS
        else None
    )


def _alphabet_step(one: str, other: str) -> int | None:
    return (
        step
        if abs(step := ord(other) - ord(one)) == 1 and (one + other).isalnum()
        else None
    )


def _find_sequence_segments(value: str) -> Iterator[Segment]:
    """Yield keyboard walks and alphanumeric sequences. The cost covers the start, length and each direction change."""
    for pattern, get_step in (("keyboard", _key_step), ("sequence", _alphabet_step)):
        run_start = 0
        straight_start = 0
        num_turns = 0
        prev_step = None
        for end in range(2, len(value) + 1):
            step = get_step(value[end - 2], value[end - 1])
            if step is None:
                run_start, num_turns = end - 1, 0
            elif step != prev_step:
                straight_start, num_turns = end - 2, num_turns + 1
            prev_step = step
            for start, segment_turns in (
                {(run_start, num_turns), (straight_start, 1)} if step else ()
            ):
                if end - start >= 3:
                    yield Segment(
                        pattern,
                        start,
                        end,
                        log2(len(_KEY_POSITIONS) / 2 * (end - start))
                        + 3.5 * segment_turns
                        - 2,
                    )


class GuessCostEstimator:
    """Estimates guess cost using a word list ranked most likely first. Time and memory are linear in value length."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        normalized_words = dict.fromkeys(
            word.translate(_NORMALIZATION_TABLE) for word in words
        )
        self._word_bits = {
            word: log2(rank + 2) for rank, word in enumerate(normalized_words)
        }
        self._prefixes = {
            word[:length]
            for word in normalized_words
            for length in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty value."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.segments(value))

    def candidates(self, value: str) -> Iterator[Segment]:
        """Return all segments that match a pattern other than brute force. Segments may overlap."""
        return chain(
            self._words(value),
            _find_date_segments(value),
            self._repeats(value),
            _find_sequence_segments(value),
        )

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, with a penalty of `SEGMENT_BITS` per segment."""
        segments_by_end = defaultdict(list)
        for segment in self.candidates(value):
            segments_by_end[segment.end].append(segment)
        # Dynamic programming state per prefix: the minimum cost, and the start and pattern of its last segment.
        min_costs = array("d", [0])
        starts = array("q", [0])
        patterns = [""]
        brute_force_start, brute_force_cost = 0, inf
        for end, character in enumerate(value, 1):
            # The best brute-force span ending here either extends the previous one or starts at this character.
            brute_force_cost, brute_force_start = min(
                (brute_force_cost, brute_force_start), (min_costs[-1], end - 1)
            )
            brute_force_cost += _character_bits(character)
            options = [
                (
                    min_costs[candidate.start] + candidate.bits,
                    candidate.start,
                    candidate.pattern,
                )
                for candidate in segments_by_end.pop(end, ())
            ]
            cost, start, pattern = min(
                [(brute_force_cost, brute_force_start, "brute force"), *options]
            )
            min_costs.append(cost + SEGMENT_BITS)
            starts.append(start)
            patterns.append(pattern)
        best_segments, end = [], len(value)
        while end:
            start = starts[end]
            best_segments.append(
                Segment(
                    patterns[end],
                    start,
                    end,
                    min_costs[end] - min_costs[start] - SEGMENT_BITS,
                )
            )
            end = start
        return best_segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_NORMALIZATION_TABLE)
        for start in range(len(value)):
            for end in range(start + 1, len(value) + 1):
                word = normalized[start:end]
                if word not in self._prefixes:
                    break
                if word in self._word_bits:
                    raw_word = value[start:end]
                    num_substitutions = sum(map(str.__ne__, raw_word, word))
                    variation_bits = (
                        1
                        if num_substitutions
                        and raw_word in (word.upper(), word.capitalize())
                        else num_substitutions
                    )
                    yield Segment(
                        "word", start, end, self._word_bits[word] + variation_bits
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in chain.from_iterable(
            pattern.finditer(value) for pattern in _REPEAT_PATTERNS
        ):
            yield Segment(
                "repeat",
                *match.span(),
                self.bits(match[1]) + log2(len(match[0]) / len(match[1])),
            )
