"""Regex rules for extracting candidate PII spans. Each rule runs in time linear in the text length."""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARACTERS = 40
CANDIDATES_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, valid: boolean, value: string, before: string, "
    "after: string>>"
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


class CandidateRule(NamedTuple):
    """An extraction rule: the `cue` regex prefilters texts, `pattern` captures a candidate and `check` validates it."""

    cue: str
    pattern: str
    check: Callable[[str], bool] = bool


# Formats that are always treated as PII if they pass validation. Where a pattern has a second alternative, it consumes
# a run in which no match can start, so the regex engine does not retry from every character of that run.
FORMAT_RULES = {
    "email": CandidateRule(
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
    ),
    "ip": CandidateRule(r"\d\.\d+\.\d+\.\d", r"(\d++\.\d++\.\d++\.\d+)|\d+", _is_ipv4),
    "card": CandidateRule(
        r"(\d[ -]?){16}",
        r"(\d(?:[ -]?\d)++)",
        lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": CandidateRule(
        r"\+\d",
        r"(\+\d[ ().\d-]+\d)",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"
_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_DATE_PATTERN = rf"\d\d?[./-]\d\d?[./-]\d{{4}}|\d{{4}}-\d\d-\d\d|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}}"
_STREET_PATTERN = r"\d{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Way)"
# High-recall patterns that overlap and produce many false positives. Validation results are only used as features.
HEURISTIC_RULES = {
    "mailbox": CandidateRule(
        rf"\w{_AT}[\w-]+{_DOT}\w",
        rf"\b(\w[\w.+-]{{0,63}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}})",
    ),
    "netaddress": CandidateRule(
        r":[[:xdigit:]]*:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        _is_ipv6,
    ),
    "payment": CandidateRule(
        r"(\d[ .-]?){13}",
        r"(?<!\d)(?=(\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5})(?!\d))",
        lambda value: passes_luhn(_extract_digits(value)),
    ),
    "telephone": CandidateRule(
        r"(\d[ ()./-]{0,2}){7}",
        r"(?<![\d(])(?=(?:[ ()./-]{0,2}\d){7})((?:\(\d{2,5}\) ?)?\d{1,15}+(?:[ ./-]\d{2,8}+){0,4})(?!\d)",
        lambda value: 9 <= len(_extract_digits(value)) <= 13,
    ),
    "ssn": CandidateRule(
        r"\d{3}[ -]?\d\d[ -]?\d{4}",
        r"\b(\d{3}([ -]?)\d\d\2\d{4})\b",
        lambda value: not re.match(
            r"000|666|9|...00|.....0000", _extract_digits(value)
        ),
    ),
    "iban": CandidateRule(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        lambda value: iban_remainder(value) == 1,
    ),
    "birthdate": CandidateRule(_DATE_PATTERN, rf"\b({_DATE_PATTERN})\b"),
    "street": CandidateRule(_STREET_PATTERN, rf"\b({_STREET_PATTERN})\b"),
}


def find_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's valid format matches and all its heuristic matches, with their surrounding context."""
    candidates = [[] for _ in range(len(texts))]
    for kind, rule in (FORMAT_RULES | HEURISTIC_RULES).items():
        pattern = re.compile(rule.pattern, re.ASCII)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.cue)
        ).to_pylist():
            text = texts[row_index].as_py()
            for match in pattern.finditer(text):
                if match[1] and (
                    (is_valid := rule.check(match[1])) or kind in HEURISTIC_RULES
                ):
                    start, end = match.span(1)
                    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
                    after = text[end : end + CONTEXT_CHARACTERS]
                    candidates[row_index].append(
                        (kind, start, end, is_valid, match[1], before, after)
                    )
    return candidates
