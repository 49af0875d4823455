"""Strict parsing of the hotel system's JSON responses.

Spark's parsers ignore trailing text after the first value, return null when a size limit is
exceeded and re-serialize their output. This module therefore only validates a document and splits
it into records, one at a time. Spark then parses each record and raises if one exceeds a limit.
"""

import json
import re
from collections.abc import Iterator
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType, VariantType

from innflow.schemas import BOOLEAN, STRING, struct

JSON_OBJECT_TYPE = MapType(STRING, VariantType())

_SPLIT_RESULT_SCHEMA = struct(readable=BOOLEAN, records=ArrayType(STRING))
_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")


class _RawNumber(str):
    """A JSON number kept as its original text."""


def _reject_json_constant(word: str) -> NoReturn:
    raise ValueError(f"{word} is not JSON")


def _to_json_text(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return value if isinstance(value, _RawNumber) else json.dumps(value)


class _JsonArraySplitter:
    """Scans a document's top-level object and one array in it, delegating the rest to ``json``."""

    def __init__(self, verbatim: bool):
        self._decoder = json.JSONDecoder(
            object_pairs_hook=None if verbatim else self._note_repeats,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_json_constant,
        )
        self._text = ""
        self._at = 0
        self._has_repeats = False

    def records(self, text: str, key: str) -> list[str] | None:
        """Return the objects in the array under ``key`` as JSON strings, or None if there is no array.

        Raises ``ValueError`` unless ``text`` is exactly one JSON object.
        """
        self._text, self._at, records = text, 0, None
        self._expect("{")
        for _ in self._members("}"):
            name, _ = self._value()
            if type(name) is not str:
                raise ValueError("a key must be a string")
            self._expect(":")
            if name == key and self._take("["):
                elements = (self._value() for _ in self._members("]"))
                records = [
                    json_text
                    for value, json_text in elements
                    if isinstance(value, dict)
                ]
            else:
                self._value()
                records = None if name == key else records
        if self._skip_space() < len(text):
            raise ValueError("text follows the object")
        return records

    def _note_repeats(self, pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        members = dict(pairs)
        self._has_repeats |= len(members) < len(pairs)
        return members

    def _value(self) -> tuple[Any, str]:
        start, self._has_repeats = self._skip_space(), False
        value, self._at = self._decoder.raw_decode(self._text, start)
        return value, (
            _to_json_text(value) if self._has_repeats else self._text[start : self._at]
        )

    def _members(self, closing_token: str) -> Iterator[None]:
        if not self._take(closing_token):
            yield
            while self._take(","):
                yield
            self._expect(closing_token)

    def _skip_space(self) -> int:
        self._at = _WHITESPACE_RE.match(self._text, self._at).end()
        return self._at

    def _take(self, token: str) -> bool:
        matched = self._text.startswith(token, self._skip_space())
        self._at += matched
        return matched

    def _expect(self, token: str) -> None:
        if not self._take(token):
            raise ValueError(f"{token} is missing")


def split_document(text: Column, key: Column, verbatim: bool = False) -> Column:
    """Validate a JSON document and split it into a struct of ``readable`` and ``records``.

    ``readable`` is true if ``text`` is exactly one JSON object. ``records`` holds the objects in
    the array under ``key`` as JSON strings, or null if there is no such array. Records keep their
    original text, except that duplicate keys keep only the last value unless ``verbatim`` is set.
    """

    def split(texts: pa.Array, keys: pa.Array) -> pa.Array:
        splitter = _JsonArraySplitter(verbatim)
        results = []
        for body, array_key in zip(
            texts.cast(pa.large_binary()), keys.to_pylist(), strict=True
        ):
            try:
                results.append(
                    (True, splitter.records((body.as_py() or b"").decode(), array_key))
                )
            except ValueError:
                results.append((False, None))
        return pa.array(results, to_arrow_type(_SPLIT_RESULT_SCHEMA))

    return F.arrow_udf(split, _SPLIT_RESULT_SCHEMA)(text, key)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or null for JSON null."""
    first_char = F.left(F.to_json(value), F.lit(1))
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(first_char != "n", "number")
    )
