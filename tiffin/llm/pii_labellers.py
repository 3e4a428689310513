"""Candidate PII span extraction, and the labelling functions that vote on each span.

A span matching a strict format is PII regardless of the votes. Looser formats only generate candidates.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tiffin.llm.weak_labels import ABSTAIN, NO, YES

KINDS = ("email", "ip", "card", "phone", "national_id", "secret", "name")
LABELLERS = ("regex", "validity", "gazetteer", "context")

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Christopher Claire Daniel
    David Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Lukas Manuel Maria María Marie Mary Matthew Michael
    Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang
""".split()

# Titles that precede a name, in the same languages.
TITLES = tuple(
    "Dr. Frau Herr Madame Miss Monsieur Mr. Mrs. Ms. Prof. Señor Señora".split()
)

# Capitalised words that indicate a place, institution or document rather than a person.
IMPERSONAL_WORDS = """
    Act Agreement Airport Avenue Bank College Commons Company Corporation County Foundation Hospital Inc
    Institute License Ltd Museum Park Public Road School Square Street University Version
""".split()

# Personal email providers, and role-based mailboxes that do not identify a person.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex".split()
)
ROLE_MAILBOXES = "admin contact info no-reply noreply sales support webmaster".split()

# Prefixes of well-known access key formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_", "xoxb-", "xoxp-")

# The (positive, negative) patterns that the gazetteer matches against a span, by kind.
_GAZETTEER = {
    "email": (
        rf"(?i)\b(?:{'|'.join(MAIL_PROVIDERS)})\b",
        rf"(?i)^(?:{'|'.join(ROLE_MAILBOXES)})\b",
    ),
    "ip": (r"^(?:[1-9][0-9]{1,2}\.|2[0-9a-f]{3}:)", r"^(?:0|127|255)\."),
    "card": (r"^(?:4|5[1-5]|3[47]|6011|65)", r"^[0189]"),
    "phone": (r"^\+(?:1|33|34|44|49)", r"^(?:\+1\W*|\()?8(?:00|88|77)\b"),
    "national_id": (None, r"^(?:000|666|9)|^123-45-6789"),
    "secret": (
        rf"^(?:{'|'.join(KEY_PREFIXES)})",
        r"(?i)example|changeme|placeholder|your|xxxx",
    ),
    "name": (
        rf"^(?:{'|'.join(GIVEN_NAMES)})\b",
        rf"\b(?:{'|'.join(IMPERSONAL_WORDS)})\b",
    ),
}

# Cue words shortly before a span: positive cues by kind, and negative cues that apply to all kinds.
_CONTEXT_CUES = {
    "email": "contact e email mail reach write".split(),
    "ip": "address client host ip login server".split(),
    "card": "amex card credit debit mastercard visa".split(),
    "phone": "call cell fax mobile phone tel telephone".split(),
    "national_id": "security social ssn".split(),
    "secret": "apikey key passwd password pwd secret token".split(),
    "name": "dear dr frau herr madame miss monsieur mr mrs ms name prof regards señor señora".split(),
}
_NEGATIVE_CONTEXT_CUES = (
    "build doi invoice isbn order release serial sku version".split()
)
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3


class Span(NamedTuple):
    """A candidate span with code point offsets (end exclusive) and a flag for strict format matches."""

    kind: str
    start: int
    end: int
    strict: bool


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


class _PiiFormat(NamedTuple):
    """A regex with a cheap substring prefilter and predicates for strict and candidate matches."""

    kind: str
    hints: tuple[str, ...]
    pattern: str
    is_strict: Callable[[str], bool] = lambda value: False
    is_candidate: Callable[[str], bool] = lambda value: True


_DIGITS = tuple("0123456789")
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_NAME_WORD = "[A-ZÀ-Þ][a-zß-ÿ]++"
_TITLE = "|".join(map(re.escape, TITLES))

# Checking the word boundary with a trailing lookbehind lets the search skip to the next capital letter.
_GIVEN_NAME = "|".join(rf"{name}(?<!\w{name})" for name in GIVEN_NAMES)

# If a pattern has a capture group, the group defines the span.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        ("at]", "at)"),
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    _PiiFormat(
        "ip", _DIGITS, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    _PiiFormat(
        "ip", (":",), r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])"
    ),
    _PiiFormat(
        "card",
        _DIGITS,
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
        lambda value: 13 <= len(_extract_digits(value)) <= 19,
    ),
    # Catch a card number adjacent to another number, which the pattern above merges into one match.
    _PiiFormat(
        "card",
        _DIGITS,
        r"\b[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3})\b",
        is_candidate=_passes_luhn,
    ),
    _PiiFormat(
        "phone",
        ("+",),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
    _PiiFormat(
        "phone",
        _DIGITS,
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    ),
    _PiiFormat(
        "national_id", _DIGITS, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    _PiiFormat(
        "secret", KEY_PREFIXES, rf"\b(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}+"
    ),
    _PiiFormat(
        "secret",
        ("=", ":"),
        r"(?i)(?:key|passwd|password|pwd|secret|token)[\"']? ?[=:] ?[\"']?([\w+/-]{8,}+)",
    ),
    _PiiFormat("name", TITLES, rf"\b(?:{_TITLE}) ({_NAME_WORD}(?: {_NAME_WORD})?)"),
    _PiiFormat("name", (" ",), rf"(?:{_GIVEN_NAME})(?: {_NAME_WORD}){{1,2}}"),
)


def find_spans(text: str) -> list[Span]:
    """Return all strict spans plus non-overlapping candidates, preferring the longer candidate on overlap."""
    candidates = list(_find_emails(text))
    for kind, hints, pattern, is_strict, is_candidate in _PII_FORMATS:
        if any(hint in text for hint in hints):
            for match in re.finditer(pattern, text):
                group = match.re.groups
                if is_candidate(match[group]):
                    candidates.append(
                        Span(kind, *match.span(group), is_strict(match[group]))
                    )

    spans = []
    covered = bytearray(len(text) if candidates else 0)
    for span in sorted(
        candidates, key=lambda span: (not span.strict, span.start - span.end)
    ):
        if span.strict or 1 not in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            spans.append(span)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def extract_votes_and_features(text: str, span: Span) -> tuple[list[int], list[str]]:
    """Return a span's votes from the `LABELLERS` and its classifier features."""
    value = text[span.start : span.end]
    left_context = _tokenise(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    )[-_CONTEXT_WORDS:]
    right_context = _tokenise(text[span.end : span.end + _CONTEXT_CHARACTERS])[:1]
    positive_match, negative_match = (
        bool(pattern and re.search(pattern, value)) for pattern in _GAZETTEER[span.kind]
    )
    positive_cue, negative_cue = (
        any(word in cues for word in left_context)
        for cues in (_CONTEXT_CUES[span.kind], _NEGATIVE_CONTEXT_CUES)
    )
    votes = [
        _vote(span.strict, False),
        _validity_vote(span.kind, value),
        _vote(positive_match, negative_match),
        _vote(positive_cue, negative_cue),
    ]

    shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", value))
    features = [
        "any",
        f"shape={shape[:16]}",
        f"length={len(value).bit_length()}",
        *[f"before={word}" for word in left_context],
        *[f"after={word}" for word in right_context],
        *[f"{labeller}={vote}" for labeller, vote in zip(LABELLERS, votes)],
    ]
    return votes, [f"{span.kind} {feature}" for feature in features]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost matches in linear time, starting only at the last match's end or a local-part boundary."""
    if "@" not in text:
        return
    adjacent_regex = re.compile(_EMAIL)
    boundary_regex = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL}")
    position = 0
    while match := adjacent_regex.match(text, position) or boundary_regex.search(
        text, position
    ):
        yield Span("email", *match.span(), True)
        position = match.end()


def _validity_vote(kind: str, value: str) -> int:
    """Vote on whether a value passes its kind's validation rules, such as a checksum, or abstain if none apply."""
    match kind:
        case "email":
            return _vote(
                bool(re.search(r"\W[A-Za-z]{2,12}$", value)), value[-1].isdigit()
            )
        case "ip":
            return YES if ":" in value or _has_valid_octets(value) else NO
        case "card":
            return YES if _passes_luhn(value) else NO
        case "phone":
            return YES if 8 <= len(_extract_digits(value)) <= 15 else NO
        case "national_id":
            return NO if "-00-" in value or value.endswith("0000") else YES
        case "secret":
            return _vote(
                len(set(value)) >= 8 and bool(_extract_digits(value)),
                value.isalpha() and value.islower(),
            )
    return ABSTAIN


def _tokenise(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _vote(is_positive: bool, is_negative: bool) -> int:
    return NO if is_negative else YES if is_positive else ABSTAIN
