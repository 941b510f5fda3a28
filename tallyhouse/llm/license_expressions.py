"""Parse and classify SPDX license expressions such as `MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`."""

from __future__ import annotations

import re
from enum import IntEnum


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    UNSTATED = 0
    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    WEAK_COPYLEFT = 3
    STRONG_COPYLEFT = 4
    RESTRICTED_USE = 5
    UNKNOWN = 6
    PROPRIETARY = 7


# License families, given as SPDX identifier prefixes. The longest matching prefix is used.
_FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense wtfpl",
    LicenseCategory.PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ncsa odc-by postgresql psf python x11 zlib",
    LicenseCategory.WEAK_COPYLEFT: "cddl epl lgpl mpl ms-rl ofl",
    LicenseCategory.STRONG_COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
    LicenseCategory.RESTRICTED_USE: "busl cc-by-nc cc-by-nd elastic polyform sspl",
    LicenseCategory.PROPRIETARY: "proprietary",
}
_CATEGORY_BY_FAMILY = {
    family: category
    for category, names in _FAMILIES_BY_CATEGORY.items()
    for family in names.split()
}
_FAMILY_PATTERN = re.compile(
    f"(?:{'|'.join(sorted(_CATEGORY_BY_FAMILY, key=len, reverse=True))})(?![a-z])"
)
# Prefixes of the license exceptions that allow other works to link to copyleft code.
_LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


def classify_license(identifier: str) -> LicenseCategory:
    """Return the category of a lowercase license identifier."""
    match = _FAMILY_PATTERN.match(identifier)
    return _CATEGORY_BY_FAMILY[match[0]] if match else LicenseCategory.UNKNOWN


def to_postfix(line: str) -> list[str]:
    """Parse the expression at the start of `line` into lowercase postfix tokens using the shunting-yard algorithm.

    Parsing stops at the first non-operator after a complete expression, such as a closing comment
    delimiter. Raises `ValueError` if the line does not start with a valid expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    previous_tokens = ["", ""]
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(line.lower())):
        if expects_operand:
            if token == "(" and previous_tokens[-1] != "with":
                operator_stack.append(token)
            elif token[0].isascii() and token[0].isalnum() and token not in _PRECEDENCE:
                output.append(token)
                expects_operand = False
            else:
                break
        elif token in _PRECEDENCE:
            if token == "with" and (
                previous_tokens[-1] == ")" or previous_tokens[-2] == "with"
            ):
                raise ValueError("WITH must follow a single licence")
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
        previous_tokens = [previous_tokens[-1], token]
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[LicenseCategory, list[str]]:
    """Return the least restrictive category that satisfies a postfix expression, and the licenses it references."""
    stack, licenses = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(classify_license(token))
            licenses.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            allows_linking = licenses.pop().startswith(_LINKING_EXCEPTIONS)
            stack.append(
                LicenseCategory.WEAK_COPYLEFT
                if allows_linking and left == LicenseCategory.STRONG_COPYLEFT
                else left
            )
        else:
            stack.append(min(left, right) if token == "or" else max(left, right))
    return stack.pop(), licenses
