"""Parse SPDX license expressions with the shunting-yard algorithm and score their restrictiveness."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# SPDX operator precedence; higher values bind more tightly.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Restriction score by license family. Labels are resolved by longest prefix match.
RESTRICTION = {
    **dict.fromkeys(("cc0", "unlicense", "0bsd", "public-domain"), 0.1),
    **dict.fromkeys(
        ("mit", "bsd", "apache", "isc", "zlib", "bsl", "psf", "cc-by"), 0.2
    ),
    **dict.fromkeys(("lgpl", "mpl", "epl", "cddl"), 0.4),
    **dict.fromkeys(("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"), 0.6),
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.8),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.9

_TOKEN_RE = re.compile(r"[a-z0-9][a-z0-9.+:-]*|\S")
_VERSION_SUFFIX_RE = re.compile(r"(\.0)?(\+|-only|-or-later)?\.?$")
_CC_VERSION_RE = re.compile(r"-[0-9.]+$")


class LicenseTerms(NamedTuple):
    """A canonical license ``expression``, the ``restriction`` score of its most permissive option,
    and the ``precedence`` of its outermost operator."""

    expression: str
    restriction: float
    precedence: int = max(PRECEDENCE.values()) + 1


def normalize_license_id(identifier: str) -> str:
    """Normalize an identifier to a short label: ``gpl-3.0-only`` to ``gpl-3``, ``cc-by-4.0`` to ``cc-by``."""
    label = _VERSION_SUFFIX_RE.sub("", identifier.rstrip("-:"), count=1)
    return _CC_VERSION_RE.sub("", label) if label.startswith("cc") else label


def get_restriction(label: str) -> float:
    while label and label not in RESTRICTION:
        label = label.rpartition("-")[0]
    return RESTRICTION.get(label, UNKNOWN_RESTRICTION)


def tokens(text: str) -> Iterable[str]:
    """Tokenize lowercase text into identifiers, operators and punctuation."""
    return (match[0] for match in _TOKEN_RE.finditer(text))


def to_postfix(infix: Iterable[str]) -> list[str]:
    """Convert the leading infix expression to a list of labels and operators in postfix order.

    Parsing stops at the first token that cannot continue the expression, such as a comment terminator.
    Raises ValueError if the expression is incomplete at that point.
    """
    output = []
    operator_stack = []
    depth = 0
    expect_operand = True
    for token in infix:
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expect_operand
            and token.isascii()
            and token[0].isalnum()
            and normalize_license_id(token) not in PRECEDENCE
        ):
            output.append(normalize_license_id(token))
            expect_operand = False
        elif not expect_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise ValueError("incomplete licence expression")
    return output + operator_stack[::-1]


def combine_terms(
    left: LicenseTerms, operator: str, right: LicenseTerms
) -> LicenseTerms:
    """Combine two operands: ``or`` takes the lower restriction and ``and`` the higher. A ``with``
    exception reduces strong copyleft to weak copyleft, as linking exceptions do."""
    if operator == "with":
        restriction = (
            RESTRICTION["lgpl"]
            if left.restriction == RESTRICTION["gpl"]
            else left.restriction
        )
    else:
        restriction = (min if operator == "or" else max)(
            left.restriction, right.restriction
        )
    precedence = PRECEDENCE[operator]
    operands = (
        (
            operand.expression
            if operand.precedence >= precedence
            else f"({operand.expression})"
        )
        for operand in (left, right)
    )
    return LicenseTerms(f" {operator.upper()} ".join(operands), restriction, precedence)


def evaluate(postfix: Iterable[str]) -> LicenseTerms:
    stack = []
    for token in postfix:
        if token in PRECEDENCE:
            stack[-2:] = [combine_terms(stack[-2], token, stack[-1])]
        else:
            stack.append(LicenseTerms(token, get_restriction(token)))
    return stack[0]
