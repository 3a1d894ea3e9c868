"""Tests for JSON field discovery, using synthetic edge-case and malformed documents."""

import json

from lotline.operators.json_fields import flatten_json_fields
from tests.support import to_multiset, table

DOCUMENTS = [
    '{"a": "12", "b": 12, "c": "{\\"x\\": 1}", "d": "true", "e": false, "f": null}',
    '{"list": [{"x": 1}], "empty": []}',
    '{"a": {"gone": 1}, "a": {"b": 1, "b": "last", "c": {}}, "A": -1.5e3}',
    '{"": {"": ""}, "back\\\\": "\\\\", "\\u00e9\\"": "\'", "\'": 1}',
    '{"1": {"2": {"3": {"4": {"5": {"6": true}}}}}}',
    json.dumps({"long": '"\\' * 20_000}),
    *[
        "{}",
        "[1]",
        '"text"',
        "null",
        "",
        '{"a": 1',
        "{'a': 1}",
        '{"a": 1}}',
        '{"a": 1} x',
        None,
    ],
]


def fields_of(value, path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from fields_of(child, (*path, key))
    elif path:
        json_types = {str: "string", bool: "boolean", list: "array", type(None): "null"}
        yield ".".join(path), json_types.get(type(value), "number")


def parsed(document):
    try:
        return json.loads(document or "")
    except ValueError:
        return None


def test_flattened_fields_match_python_reference(spark):
    fields_df = flatten_json_fields(
        table(spark, "key int, json string", enumerate(DOCUMENTS)), "key", "json"
    )
    assert to_multiset(fields_df) == to_multiset(
        (key, *field)
        for key, text in enumerate(DOCUMENTS)
        for field in fields_of(parsed(text))
    )
