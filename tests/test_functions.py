"""Tests for column expressions against Python's text, datetime and JSON handling. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
import sys
from datetime import timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from linkflow.functions.html import (
    FILLER_TEXT,
    extract_link_targets,
    render_page_html,
    parse_page_id,
)
from linkflow.functions.json_objects import parse_objects, parse_typed_objects
from linkflow.functions.numbers import floor_div, score_sort_key
from linkflow.functions.text import WHITESPACE, decode_utf8, strip
from linkflow.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    to_utc_date,
)
from tests.support import create_df, settings

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
INPUT_COLUMN = "x"


def evaluate(spark, values, value_type, expression):
    return (
        create_df(spark, [(value,) for value in values], f"{INPUT_COLUMN} {value_type}")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    )


@few_examples
@given(st.lists(st.text(WHITESPACE + "a\u200b\ufeff😀"), min_size=20))
def test_strip(spark, texts):
    assert evaluate(spark, texts, "string", strip(INPUT_COLUMN)) == [
        text.strip() for text in texts
    ]


def test_decode_utf8_replaces_each_invalid_sequence(spark):
    rng = random.Random(1)
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xff"
    samples = [bytes(rng.choices(alphabet, k=5)) for _ in range(2000)]
    assert evaluate(spark, samples, "binary", decode_utf8(col(INPUT_COLUMN))) == [
        s.decode(errors="replace") for s in samples
    ]


@few_examples
@given(st.lists(st.datetimes(timezones=st.just(timezone.utc)), min_size=20))
def test_timestamp_functions_ignore_session_timezone(spark, timestamps):
    with settings(spark, {"spark.sql.session.timeZone": "Australia/Lord_Howe"}):
        actual = evaluate(
            spark,
            timestamps,
            "timestamp",
            struct(
                format_iso_timestamp(INPUT_COLUMN),
                parse_iso_timestamp(format_iso_timestamp(INPUT_COLUMN)),
                to_utc_date(INPUT_COLUMN),
            ),
        )
    assert [tuple(row.values()) for row in actual] == [
        (ts.isoformat(), ts, ts.date()) for ts in timestamps
    ]


def test_floor_division_is_exact(spark):
    numbers = [-7, -6, 0, 5, 2**62 + 1]
    assert evaluate(spark, numbers, "long", floor_div(col(INPUT_COLUMN), 3)) == [
        number // 3 for number in numbers
    ]


def test_scores_tie_at_nine_significant_digits(spark):
    scores = [
        9.99999999e-5,
        9.9999999996e-5,
        1e-4,
        1.000000004e-4,
        1.000000006e-4,
        0.1 + 0.2,
        0.3,
    ]
    a, b, c, d, e, f, g = evaluate(
        spark, scores, "double", score_sort_key(INPUT_COLUMN)
    )
    assert a < b == c == d < e < f == g


@pytest.mark.parametrize(
    ("html", "targets"),
    [
        ('<a HREF="1.html"><a HREF="1.html">', [1, 1]),
        ('<A href="007.HTML">', [7]),
        ('<a\n\thref="2.html"><!-- <a href="8.html"> -->', [2, 8]),
        (
            '<a class="x" href="3.html"><a href=\'4.html\'><a href="-5.html"><a href="6.html#f"><a href="٣.html">',
            [],
        ),
        (
            '<a href="9223372036854775807.html"<a href="9223372036854775808.html"',
            [2**63 - 1, None],
        ),
    ],
)
def test_extracts_link_targets(spark, html, targets):
    assert evaluate(spark, [html], "string", extract_link_targets(INPUT_COLUMN)) == [
        targets
    ]


def test_parse_page_id_matches_prefix_literally(spark):
    names = ["a.b+/1.html", "axbb/1.html", "a.b+/01.html", "a.b+/1.html\n"]
    assert evaluate(spark, names, "string", parse_page_id(INPUT_COLUMN, "/a.b+/")) == [
        1,
        None,
        None,
        None,
    ]


def test_renders_page_html(spark):
    empty_html, html_with_links = evaluate(
        spark, [[], [5, 120]], "array<long>", render_page_html(col(INPUT_COLUMN))
    )
    assert empty_html == "<!DOCTYPE html>\n<html>\n<body>\n</body>\n</html>\n"
    assert len(FILLER_TEXT) == 445
    assert len(html_with_links) == 46 + 2 * 491 + 4
    assert html_with_links.endswith(
        'laborum.\n<p>\n<a HREF="120.html"> This is a link </a>\n<p>\n</body>\n</html>\n'
    )


def generate_malformed_json() -> list[str]:
    rng = random.Random(2)
    valid_texts = [
        '{"a": "x\\"\\n", "b": [1, {"a": null, "c": "s"}], "a": 12}',
        '{"b":{"c":1,"c":2},"a":"s7"} ',
    ]
    valid_texts.append('{"a":null}')
    texts = ['{"a":NaN}', '{"a":1,}', '{"a":01}', '{"a":"\\x}']
    texts += ['{},{"_mark":"1"}]}', '{}],"items":[{},{}', "\ufeff{}", "{}//"]
    for _ in range(6000):
        text = rng.choice(valid_texts)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *"{}[]\",:\\ \n\x00'1-"])
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    return sorted(set(texts))


def parse_json_strict(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_extracts_json_fields_as_text(spark):
    parsed_df, doc = parse_objects(
        create_df(spark, zip(generate_malformed_json()), "x string"),
        col(INPUT_COLUMN),
        ["a"],
    )
    for text, is_valid, actual in parsed_df.select(
        INPUT_COLUMN, doc.valid, doc.text("a", lit("absent"))
    ).collect():
        reference = parse_json_strict(text)
        value = None if reference is None else reference.get("a", "absent")
        expected = (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
        assert (is_valid, actual) == (reference is not None, expected), text


def test_extracts_json_fields_by_type(spark):
    parsed_df, doc = parse_typed_objects(
        create_df(spark, zip(generate_malformed_json()), "x string"),
        col(INPUT_COLUMN),
        ["a"],
    )
    for text, *actual in parsed_df.select(
        INPUT_COLUMN, doc.valid, doc.string("a"), doc.integer("a")
    ).collect():
        reference = parse_json_strict(text)
        value = (reference or {}).get("a")
        assert actual == [
            reference is not None,
            *(
                value if type(value) is value_type else None
                for value_type in (str, int)
            ),
        ], text


def test_preserves_json_number_formatting(spark):
    values = [
        "1738540800.123",
        "0.0001",
        "1e400",
        "-0",
        "2.50E+3",
        "0.12345678901234567890123",
        "9" * 1100,
    ]
    values += ['[1.10,{"b":-2e-400,"c":", 3.0]"},"\\"",7]']
    texts = [f'{{"skipped": {"8" * 1100}.5, "a" : {value} }}' for value in values]
    invalid_texts = [
        '{"a":1.5,2.5:1}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1.5.5}',
        '{"a":1.5 2}',
        '{"b":1.5,"a":-}',
    ]
    parsed_df, doc = parse_objects(
        create_df(spark, zip([*texts, '{"a":": 1.50,"}', *invalid_texts]), "x string"),
        col(INPUT_COLUMN),
        ["a"],
    )
    assert [row[0] for row in parsed_df.select(doc.text("a")).collect()] == [
        *values,
        ": 1.50,",
        *[None] * len(invalid_texts),
    ]
