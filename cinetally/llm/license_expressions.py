"""Parse SPDX expressions like `(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0`."""

import re
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    "public-domain": 0.05,
    "apache": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "mit": 0.2,
    "zlib": 0.2,
    "cc-by": 0.3,
    "epl": 0.5,
    "lgpl": 0.5,
    "mpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    UNKNOWN: 0.85,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "proprietary": 1.0,
}

# A WITH exception grants extra permissions, so a copyleft license is scored as weak copyleft.
_RELAXED_BY_EXCEPTION = {
    "gpl": RESTRICTION_SCORES["lgpl"],
    "agpl": RESTRICTION_SCORES["lgpl"],
}

# SPDX identifiers that are not prefixed with their family name.
_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")


class LicenseTerms(NamedTuple):
    """The license families in an expression and the lowest restriction score that satisfies it."""

    labels: list[str]
    restriction: float


def evaluate(text: str) -> LicenseTerms:
    """Evaluate the license expression at the start of `text`, returning `unknown` if malformed.

    OR takes the lower restriction score, AND takes the higher, and WITH has the highest precedence.
    """
    try:
        postfix = to_postfix(text.lower())
    except ValueError:
        return LicenseTerms([UNKNOWN], RESTRICTION_SCORES[UNKNOWN])
    labels, scores = [], []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token == "with":
            scores[-1] = _RELAXED_BY_EXCEPTION.get(labels[-1], scores[-1])
        elif token in _PRECEDENCE:
            scores.append((min if token == "or" else max)(scores.pop(), scores.pop()))
        elif next_token != "with":
            labels.append(family(token))
            scores.append(RESTRICTION_SCORES[labels[-1]])
    return LicenseTerms(sorted(set(labels)), scores[0])


def to_postfix(text: str) -> list[str]:
    """Convert an expression to postfix tokens using the shunting-yard algorithm.

    Parsing stops at the first complete operand that is not followed by an operator.
    """
    output, operators = [], []
    position = 0
    prev_token = "("
    expect_operand = True
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
        if expect_operand:
            if (
                token in _PRECEDENCE
                or token == ")"
                or (token, prev_token) == ("(", "with")
            ):
                raise ValueError(f"{token!r} cannot follow {prev_token!r}")
            expect_operand = token == "("
            (operators if expect_operand else output).append(token)
        elif token in _PRECEDENCE:
            if token == "with" and (prev_token == ")" or operators[-1:] == ["with"]):
                raise ValueError("An exception must follow a single licence")
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expect_operand = True
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                break
            operators.pop()
        else:
            break
        prev_token = token
    if expect_operand or "(" in operators:
        raise ValueError("The expression is unfinished")
    return output + operators[::-1]


def family(identifier: str) -> str:
    """Return the license family of a lowercase SPDX identifier by longest prefix match."""
    parts = identifier.rstrip(".+").split("-", 3)
    for n_parts in (3, 2, 1):
        prefix = "-".join(parts[:n_parts])
        if prefix in RESTRICTION_SCORES or prefix in _ALIASES:
            return _ALIASES.get(prefix, prefix)
    return UNKNOWN
