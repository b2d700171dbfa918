"""Topic message codec: a record is a UTF-8 JSON array of strings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.schemas import TOKENS

# A JSON string: unescaped runs are matched by a possessive character class,
# so the regex engine only iterates once per escape sequence.
_JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_WS = r"[ \t\n\r]*+"
# The whole value must be one JSON array whose elements are all strings.
JSON_STRING_ARRAY = rf"^{_WS}\[{_WS}(?:{_JSON_STRING}(?:{_WS},{_WS}{_JSON_STRING})*+)?{_WS}\]{_WS}\z"


def encode_message(tokens: Column) -> Column:
    """Tokens to the message value: UTF-8 bytes of a JSON array of strings."""
    return F.to_json(tokens).cast("binary")


def decode_message(value: Column) -> Column:
    """Message value to its tokens; null unless it is a JSON array of strings in UTF-8.

    ``from_json`` alone is lenient (numbers become strings, trailing text is
    ignored), so the raw text is first checked against the array grammar.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text) & text.rlike(JSON_STRING_ARRAY), F.from_json(text, TOKENS))


def may_hold(value: Column, *words: str) -> Column:
    """Can a message value have one of these words as a token? Cheap to tell: it holds the word's letters, or escapes."""
    text = value.cast("string")
    return reduce(Column.__or__, (text.contains(word) for word in words), text.contains("\\"))


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based), null when the record is shorter."""
    return F.get(tokens, i)
