"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``: their syntax and their terms."""

import re
from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = "public-domain permissive weak-copyleft copyleft no-derivatives non-commercial unknown proprietary".split()

# Licence families by category. A label is assigned to a family by longest prefix match.
LICENSE_FAMILIES = {
    "public-domain": ("cc0", "unlicense", "0bsd", "public-domain"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "python", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "copyleft": ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    "no-derivatives": ("cc-by-nd",),
    "non-commercial": ("cc-by-nc",),
    "proprietary": ("all-rights-reserved",),
}

# Exceptions that limit copyleft obligations to the licensed work itself.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENSE_FAMILIES.items()
    for family in families
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")


@dataclass(frozen=True)
class Grant:
    """An evaluated expression: its effective licence category (``terms``) and the licences it names (``labels``)."""

    terms: str
    labels: frozenset[str]
    is_single: bool = False

    @classmethod
    def of(cls, label: str) -> "Grant":
        family = max(
            (
                name
                for name in _CATEGORY_BY_FAMILY
                if f"{label}-".startswith(f"{name}-")
            ),
            key=len,
            default=None,
        )
        return cls(
            _CATEGORY_BY_FAMILY.get(family, "unknown"),
            frozenset([label]),
            is_single=True,
        )


def normalise_license_id(identifier: str) -> str:
    """Normalise an SPDX id to the notice label format: ``GPL-3.0-or-later`` and ``GPL-3.0+`` become ``gpl-3``."""
    return re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix notation using the shunting-yard algorithm.

    Operator precedence is WITH, then AND, then OR. Raises ValueError if the expression is malformed.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"{token!r} is out of place")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif not operator_stack or operator_stack.pop() != "(":
                raise ValueError("A parenthesis was never opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression ends too early")
    return output + operator_stack[::-1]


def _apply_operator(operator: str, left: Grant, right: Grant) -> Grant:
    if operator != "with":
        choose = min if operator == "or" else max
        return Grant(
            choose(left.terms, right.terms, key=LICENSE_CATEGORIES.index),
            left.labels | right.labels,
        )
    if not (left.is_single and right.is_single):
        raise ValueError("WITH joins one licence and one exception")
    exception_applies = left.terms == "copyleft" and min(right.labels).startswith(
        LINKING_EXCEPTIONS
    )
    return Grant("weak-copyleft" if exception_applies else left.terms, left.labels)


def evaluate_expression(expression: str) -> Grant:
    """Evaluate a licence expression.

    OR takes the less restrictive category and AND the more restrictive. WITH a linking exception relaxes copyleft to
    weak copyleft.
    """
    stack: list[Grant] = []
    for token in to_postfix(expression):
        if token in _PRECEDENCE:
            stack[-2:] = [_apply_operator(token, *stack[-2:])]
        else:
            stack.append(Grant.of(normalise_license_id(token)))
    return stack[0]
