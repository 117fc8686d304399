"""Recursive-descent arithmetic parser and brute-force subexpression matching over all node pairs."""

import math
import re
import sys
from functools import cache
from typing import NamedTuple

sys.setrecursionlimit(10_000)


class Node(NamedTuple):
    path: str
    value: float
    text: str


class _ExpressionParser:
    """Recursive-descent parser. Each grammar rule returns its subtree's nodes in preorder."""

    def __init__(self, text: str):
        self.text, self.end = text, 0

    def start(self) -> int:
        return len(self.text) - len(self.text[self.end :].lstrip(" "))

    def peek(self) -> str:
        return self.text[self.start() : self.start() + 1] or "$"

    def take(self) -> str:
        symbol, self.end = self.peek(), self.start() + 1
        return symbol

    def node(self, value: float, start: int, *operands: list[Node]) -> list[Node]:
        if not math.isfinite(value):
            raise ValueError
        descendants = [
            node._replace(path=f"R.{index}{node.path[1:]}")
            for index, operand in enumerate(operands)
            for node in operand
        ]
        return [Node("R", value, self.text[start : self.end]), *descendants]

    def sum(self) -> list[Node]:
        start, left = self.start(), self.product()
        while self.peek() in "+-":
            operator, right = self.take(), self.product()
            a, b = left[0].value, right[0].value
            left = self.node(a + b if operator == "+" else a - b, start, left, right)
        return left

    def product(self) -> list[Node]:
        start, left = self.start(), self.factor()
        while True:
            after_group = self.text[self.end - 1] in ")]"
            is_implicit = self.peek() in "([" or (
                after_group and self.peek() in "0123456789."
            )
            if not is_implicit and self.peek() not in "*/":
                return left
            operator = "*" if is_implicit else self.take()
            right = self.factor()
            a, b = left[0].value, right[0].value
            left = self.node(a * b if operator == "*" else a / b, start, left, right)

    def factor(self) -> list[Node]:
        start = self.start()
        if self.peek() == "-":
            self.take()
            operand = self.factor()
            return self.node(-operand[0].value, start, operand)
        if self.peek() in "([":
            open_bracket = self.take()
            inner_nodes = self.sum()
            close_bracket = self.take()
            if open_bracket + close_bracket not in ("()", "[]"):
                raise ValueError
            return inner_nodes
        number_match = re.match(r"[0-9]+\.?[0-9]*|\.[0-9]+", self.text[start:])
        if not number_match:
            raise ValueError
        self.end = start + number_match.end()
        return self.node(float(number_match.group()), start)


@cache
def nodes(text: str | None) -> list[Node]:
    if text is None or len(text) > 1000:
        return []
    parser = _ExpressionParser(text)
    try:
        parsed_nodes = parser.sum()
    except (ValueError, ZeroDivisionError):
        return []
    return parsed_nodes if parser.start() == len(text) else []


def value(text: str | None) -> float | None:
    return nodes(text)[0].value if nodes(text) else None


def close(expected: float, attempt: float) -> bool:
    return abs(expected - attempt) <= 1e-9 * max(1, abs(expected))


def correct(expected: str | None, attempt: str | None) -> bool | None:
    return (
        close(value(expected), value(attempt))
        if nodes(expected) and nodes(attempt)
        else None
    )


def label(expected: str, attempt: str) -> str | None:
    e, a = value(expected), value(attempt)
    if re.fullmatch("[0-9]+", attempt):
        return "Digits"
    if (e > 1e-9 and a < -1e-9) or (e < -1e-9 and a > 1e-9):
        return "Wrong_Sign"
    if abs(math.remainder(e, 1)) <= 1e-9 < abs(math.remainder(a, 1)):
        return "Fraction"
    return None


@cache
def pairs(expected: str | None, attempt: str | None) -> list[tuple[Node, Node]]:
    matches = [
        (e, a)
        for e in nodes(expected)
        for a in nodes(attempt)
        if close(e.value, a.value) and (e.path != "R" or a.path == "R")
    ]
    for side in (0, 1):
        ancestor_prefixes = tuple({pair[side].path + "." for pair in matches})
        matches = [
            pair
            for pair in matches
            if not pair[side].path.startswith(ancestor_prefixes)
        ]
    for side in (1, 0):
        deepest_first = sorted(
            matches, key=lambda p: (len(p[1 - side].path), p[1 - side].path)
        )[::-1]
        matches = list({pair[side].path: pair for pair in deepest_first}.values())
    return sorted(matches)


def signature(expected: str | None, attempt: str | None) -> str:
    if correct(expected, attempt) is None:
        return "Invalid"
    if correct(expected, attempt):
        return "['R']"
    paths = [e.path for e, _ in pairs(expected, attempt)]
    return label(expected, attempt) or (str(paths) if paths else "No_Match")
