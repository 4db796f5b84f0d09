"""Extracts PII mentions from a text: identifiers in a known format and unclassified candidates."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from string import ascii_letters, digits

Span = tuple[int, int]

# All patterns run in linear time: none can fail and then retry within the same long character run.
_EMAIL_LOCAL_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(
    r"""(?<![\w@.:+%/-]) (?:
        [+(]? [0-9] (?: [ ().-]{0,2} [0-9] ){6,24}+ (?! [.:/-]? [\w@] )     # digits in groups
      | (?= (?: [^\W0-9] | [.:+%/-] )*+ [0-9@] ) \w++ (?: [@.:+%/-]++ \w++ )*+  # a code or address
    )""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 6
_WORD = re.compile(r"\b[^\W\d_]+\b")
_CONTEXT_CHARACTERS = 48


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain, then scanning back from "@" for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    reversed_digits = [
        int(character) for character in reversed(found) if character.isdigit()
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        14 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_phone_number(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def _make_finder(
    regex: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        match.span() for match in regex.finditer(text) if is_valid(match[0])
    )


_FINDERS = {
    "email": _find_emails,
    "ip": _make_finder(_IP_ADDRESS, _is_ip_address),
    "card": _make_finder(_CARD_NUMBER, _is_card_number),
    "phone": _make_finder(_PHONE_NUMBER, _is_phone_number),
}
PII_KINDS = tuple(_FINDERS)


def find_mentions(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Yield (kind, start, end) for each identifier in a known format, then for each candidate.

    A candidate has kind ``None``. It is a long number, or a token containing a digit or "@", that
    does not overlap any identifier in a known format.
    """
    known_spans = sorted(
        (*span, kind) for kind, finder in _FINDERS.items() for span in finder(text)
    )
    yield from ((kind, start, end) for start, end, kind in known_spans)
    running_max_end = [0, *accumulate((end for _, end, _ in known_spans), max)]
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and running_max_end[bisect_left(known_spans, (end,))] <= start
        ):
            yield None, start, end


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, such as ``call _``, ``please call _`` and ``_ today``."""
    before = _WORD.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    patterns = (
        [*before[-1:], "_"],
        [*before[-2:], "_"],
        [*before[-1:], "_", *after[:1]],
        ["_", *after[:2]],
    )
    return sorted({" ".join(words) for words in patterns} - {"_"})
