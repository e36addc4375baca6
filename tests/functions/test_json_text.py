"""Test that the JVM-side JSON reader matches Python's strict parser. All malformed inputs are synthetic."""

import json
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    array_size,
    map_values,
    struct,
    transform_values,
)

from cadinho.functions import json_text
from tests.support import evaluate_expression

SAMPLE = (
    '[{"id": 7, "a\\"b:": "x\\\\", "n": -1.50e+3, "t": true, "z": null,\n'
    ' "nested": {"k": [1, "2", false, {}], "s": "a:1,\\"b\\":[\\u00e9]"}}, {}, {"id": "007"}]'
)


class RawNumber(str):
    """A JSON number stored as its original literal text."""


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=reject_constant
    )


def tag_types(value):
    """Recursively tag scalars with their type name so that the number 1 and the string "1" compare unequal."""
    if isinstance(value, dict):
        return {key: tag_types(field_value) for key, field_value in value.items()}
    return (
        [tag_types(element) for element in value]
        if isinstance(value, list)
        else (type(value).__name__, value)
    )


def is_json(text):
    try:
        strict_loads(text)
    except ValueError:
        return False
    return True


def parse_expected_records(text):
    page = strict_loads(text) if is_json(text) else None
    return (
        page
        if isinstance(page, list) and all(isinstance(record, dict) for record in page)
        else None
    )


def make_values_reader(transform):
    def read_values(text):
        record = json_text.deduplicate_keys(json_text.parse_records(text)[0])
        return map_values(transform_values(record, lambda _, value: transform(value)))

    return read_values


def make_row_text_reader(*keys):
    def read_row_text(text):
        row = json_text.parse_rows(text, keys)[0]
        return array(*(json_text.text_of(row[key]) for key in keys))

    return read_row_text


def assert_matches_python_json(spark, texts):
    def build_parse_results(text):
        return struct(
            json_text.is_json(text).alias("is_json"),
            json_text.count_records(text).alias("counted"),
            array_size(json_text.parse_records(text)).alias("parsed"),
            json_text.split_records(text).alias("split"),
            json_text.summarise_records(text).alias("summary"),
        )

    for text, actual in zip(
        texts, evaluate_expression(spark, build_parse_results, texts), strict=True
    ):
        expected = parse_expected_records(text)
        assert actual["is_json"] == is_json(text), text
        assert (
            actual["counted"]
            == actual["parsed"]
            == (None if expected is None else len(expected))
        ), text
        keys = list(dict.fromkeys(key for record in expected or () for key in record))
        assert actual["summary"] == (
            None if expected is None else {"records": len(expected), "keys": keys}
        ), text
        assert tag_types(
            actual["split"]
            and [strict_loads(record_json) for record_json in actual["split"]]
        ) == tag_types(expected), text


def test_only_valid_json_array_of_objects_parses_as_page(any_spark):
    edge_cases = [
        *(
            "",
            " ",
            "null",
            "1",
            '"text"',
            '"open',
            "{}",
            "[",
            "[]",
            " [ ]\n",
            "[]]",
            "[][]",
            "[],[]",
            "[] x",
            "1 2",
        ),
        *(
            "[null]",
            "[1]",
            '[""]',
            '["{}"]',
            "[[]]",
            "[{},]",
            "[{}, 5]",
            "[{},null]",
            "﻿[]",
            "[] ",
            "[]\f",
        ),
        *(
            "[{'a':1}]",
            "[{a:1}]",
            "[{1:2}]",
            "[{true:2}]",
            '[{"a"}]',
            '[{"a":}]',
            '[{"a":1 "b":2}]',
            '[{"a":"b":1}]',
        ),
        *(
            '[{"a":01}]',
            '[{"a":1.}]',
            '[{"a":.5}]',
            '[{"a":+1}]',
            '[{"a":-}]',
            '[{"a":1e}]',
            '[{"a":NaN}]',
        ),
        *(
            '[{"a":True}]',
            '[{"a":tru}]',
            '[{"a":{"b":tru}}]',
            '[{"a":"\\x"}]',
            '[{"a":"x\\1}]',
            '[{"a":"x\ny"}]',
        ),
        *(
            '[{"a":1}]],"b":[[{"a":2}]',
            '[{"a":1} /* note */]',
            '[{"a":1},{"b"',
            "<html></html>",
            '[{"":1}]',
        ),
    ]
    assert_matches_python_json(any_spark, edge_cases)


def test_truncated_and_fuzzed_pages_match_python_parser(spark):
    rng = random.Random(1)

    def mutate_sample():
        text = SAMPLE
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'"\\{}[],:0-.etfn \n'])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    truncated_pages = [SAMPLE[:end] for end in range(len(SAMPLE) + 1)]
    assert_matches_python_json(
        spark, truncated_pages + [mutate_sample() for _ in range(4000)]
    )


scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=8,
)


@given(
    st.lists(
        st.lists(st.dictionaries(st.text(), values, max_size=4), max_size=3),
        min_size=10,
        max_size=10,
    )
)
def test_generated_pages_round_trip(spark, pages):
    dump_options = (
        {"ensure_ascii": False, "separators": (",", ":")},
        {"indent": "\t", "separators": (" ,", " : ")},
    )
    assert_matches_python_json(
        spark,
        [json.dumps(page, **options) for page in pages for options in dump_options],
    )


def test_preserves_number_literals_and_distinguishes_booleans_from_strings(any_spark):
    cases = [
        ("14028003.57", "14028003.57", "number"),
        ("1e+20", "1e+20", "number"),
        ("-0", "-0", "number"),
        ("1.50", "1.50", "number"),
        ("123456789012345678901234", "123456789012345678901234", "number"),
        ("true", "True", "boolean"),
        ("false", "False", "boolean"),
        ('"true"', "true", "string"),
        ('"true:"', "true:", "string"),
        ('":"', ":", "string"),
        ('" 007\\n\\ud83c\\udf31"', " 007\n🌱", "string"),
        ('""', "", "string"),
        ('"{}"', "{}", "string"),
        ("null", None, "null"),
        (
            '{ "a:" : [1.50, ":1:", true, null] }',
            '{"a:":[1.50,":1:",true,null]}',
            "nested",
        ),
    ]
    pages = [f'[{{"k": {literal}}}]' for literal, _, _ in cases]
    assert evaluate_expression(
        any_spark, make_values_reader(json_text.text_of), pages
    ) == [[text] for _, text, _ in cases]
    assert evaluate_expression(any_spark, make_row_text_reader("k"), pages) == [
        [text] for _, text, _ in cases
    ]
    assert evaluate_expression(
        any_spark, make_values_reader(json_text.kind_of), pages
    ) == [[kind] for _, _, kind in cases]


def test_duplicate_key_keeps_last_value(spark):
    page = '[{"a": 1, "b": 2, "a": null, "\\u0062": 4, "c": 5}]'
    assert evaluate_expression(
        spark, make_values_reader(json_text.text_of), [page]
    ) == [[None, "4", "5"]]
    assert evaluate_expression(
        spark, make_row_text_reader("a", "b", "c", "absent"), [page]
    ) == [[None, "4", "5", None]]


def test_long_string_with_many_escapes_is_not_truncated(spark):
    text = 'say "1": \\\n' * 200_000
    assert evaluate_expression(
        spark, make_values_reader(json_text.text_of), [json.dumps([{"k": text}])]
    ) == [[text]]


def test_get_json_field_returns_null_for_non_object_or_missing_field(spark):
    page = '[{"a": {"uf": 1.0}, "b": "{\\"uf\\": 1}", "c": [{"uf": 1}], "d": {}, "e": null}]'
    read_field = make_values_reader(
        lambda value: json_text.marked_value_to_text(
            json_text.get_json_field(value, "uf")
        )
    )
    assert evaluate_expression(spark, read_field, [page]) == [
        ["1.0", None, None, None, None]
    ]
