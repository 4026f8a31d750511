"""Strict JSON parsing, canonical serialisation, and the subset of JSON Schema used by tools."""

import json
import operator
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "null": {type(None)},
    "boolean": {bool},
    "integer": {int},
    "number": {int, float},
    "string": {str},
    "array": {list},
    "object": {dict},
}
# Maps each constraint keyword to the type it applies to and the predicate a value must satisfy.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping | bool


def canonical(value: object) -> str:
    """Serialise a value as compact JSON with sorted keys and minimal escaping."""
    seps = (",", ":")
    return json.dumps(
        value, sort_keys=True, separators=seps, ensure_ascii=False, allow_nan=False
    )


def parse_strict_json(text: str) -> object:
    """Parse JSON, normalising 2.0 to 2. Raise ValueError if the value has no canonical form.

    This rejects duplicate keys, non-finite numbers, lone surrogates and excessive nesting.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_reject_duplicate_keys, parse_float=_parse_number
        )
        # The extra nesting reserves recursion depth for the message that will contain the value.
        canonical([[[[[value]]]]]).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return value


def require_supported_keywords(schema: Schema) -> None:
    """Reject keywords that `iter_violations` does not check, so none is silently ignored."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {', '.join(sorted(unknown))}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ]:
        require_supported_keywords(subschema)


def iter_violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the JSON path and keyword of each schema violation, such as `$.limit maximum`."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} unexpected"]
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[t] for t in ([types] if type(types) is str else types)
    ):
        yield f"{path} type"
    for keyword, (type_, check) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_]
            and not check(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if "enum" in schema and not any(
        _json_equal(value, option) for option in schema["enum"]
    ):
        yield f"{path} enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        yield f"{path} const"
    if "anyOf" in schema and all(
        any(iter_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        props = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_violations(
                value[name], props.get(name, additional), f"{path}.{name}"
            )


def _json_equal(a: object, b: object) -> bool:
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def _parse_number(text: str) -> float | int:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object repeats a key")
    return members
