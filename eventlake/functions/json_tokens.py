"""Fallback tokenizer for the rare JSON input that exceeds Spark's parser limits.

Spark limits nesting depth and number length to about 1,000 and keys to 50,000 characters, while
RFC 8259 sets no such limits. This module represents a value as a flat list of tokens, which avoids
recursion and numeric conversion.
"""

import json
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"[ \t\r\n]*+("
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    r"|true|false|null|[][{},:])"
)
_DEPTH_CHANGE = {"[": 1, "{": 1, "]": -1, "}": -1}
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_KINDS = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Thresholds well below Spark's parser limits.
SAFE_DEPTH = 200
SAFE_DIGITS = 200
SAFE_NAME_LENGTH = 10_000

JsonTokens = list[str]


def tokenize_first_value(text: str, *, alone: bool = False) -> JsonTokens | None:
    """Tokenize the first JSON value, or return None if invalid. ``alone`` rejects trailing data."""
    tokens = []
    bracket_stack = []
    expected = "value"
    end = 0
    while match := _TOKEN.match(text, end):
        token, end = match[1], match.end()
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "," or tokens[-1] in _CLOSING_BRACKETS)
        ):
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "name" if token == "{" else "value"
        elif expected == "value" and token not in ("]", "}", ",", ":"):
            expected = ","
        elif expected == "name" and token.startswith('"'):
            expected = ":"
        elif token == expected:
            expected = "name" if (token, bracket_stack[-1]) == (",", "}") else "value"
        else:
            return None
        tokens.append(token)
        if not bracket_stack:
            return None if alone and text[end:].strip(" \t\r\n") else tokens
    return None


def value_kind(value: JsonTokens) -> str:
    """Return the JSON type: object, array, string, number, boolean or null."""
    return _KINDS.get(value[0][0], "number")


def value_text(value: JsonTokens) -> str | None:
    """Return the decoded content of a string, None for null, or the JSON text of other values."""
    if value_kind(value) == "string":
        # A string may contain an unpaired surrogate, which UTF-8 cannot encode.
        return json.loads(value[0]).encode(errors="replace").decode()
    return None if value == ["null"] else "".join(value)


def elements(value: JsonTokens) -> Iterator[JsonTokens]:
    """Yield the tokens of each top-level array element or object member."""
    depth, start = 0, 1
    for index, token in enumerate(value):
        depth += _DEPTH_CHANGE.get(token, 0)
        if index > start and (depth == 0 or (depth, token) == (1, ",")):
            yield value[start:index]
            start = index + 1


def members(value: JsonTokens) -> dict[str, JsonTokens]:
    """Return an object's members as a dict, keeping the last value for duplicate keys."""
    return {value_text(member[:1]): member[2:] for member in elements(value)}


def trimmed(value: JsonTokens) -> str:
    """Serialize to JSON that Spark can parse, preserving shallow strings and short numbers.

    Deeply nested containers are emptied, and long numbers and keys are replaced with placeholders.
    """
    output_tokens, depth = [], 0
    for token, next_token in zip(value, [*value[1:], ""]):
        previous_depth = depth
        depth = depth + _DEPTH_CHANGE.get(token, 0)
        if min(previous_depth, depth) >= SAFE_DEPTH:
            continue
        if next_token == ":" and len(token) > SAFE_NAME_LENGTH:
            token = '"..."'
        elif len(token) > SAFE_DIGITS and value_kind([token]) == "number":
            token = "0.5"
        output_tokens.append(token)
    return "".join(output_tokens)


def paths_and_kinds(value: JsonTokens) -> set[tuple[str, str]]:
    """Return the (path, JSON type) pairs below the root, with paths such as ``$.a[].b``."""
    # Stack of open containers: each one's path and its (path, type) pairs by key or token index.
    stack: list[tuple[str, dict[object, set]]] = [("", {})]
    for index, token in enumerate(value):
        path, children = stack[-1]
        if token in ("]", "}"):
            stack.pop()
            next(reversed(stack[-1][1].values())).update(*children.values())
        elif token not in (",", ":") and value[index + 1 : index + 2] != [":"]:
            key = (
                value_text([value[index - 2]])
                if index and value[index - 1] == ":"
                else None
            )
            path = path + ("[]" if key is None else f".{key}") if index else "$"
            children.pop(key, None)
            children[index if key is None else key] = (
                {(path, value_kind([token]))} if index else set()
            )
            if token in _CLOSING_BRACKETS:
                stack.append((path, {}))
    return stack[0][1][0]
