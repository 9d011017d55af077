"""Tests for column expressions and per-object helpers, using hand-picked inputs."""

import re
import time
from random import Random

import pytest
from pyspark.sql.functions import col

from rooftree.errors import UnreadableObject
from rooftree.functions.bitmaps import (
    count_ink_pixels,
    decode_bitmap,
    extract_text_cells,
)
from rooftree.functions.csv_text import split_fields
from rooftree.functions.html import html_text
from rooftree.functions.keys import escape_file_name, is_awkward, percent_decoded
from rooftree.functions.numbers import (
    parse_decimal,
    parse_integer,
    plain_integer_text,
    range_index,
    repair_integer,
)
from rooftree.functions.pricing import list_price
from tests.helpers import TYPEFACE, render_bitmap


@pytest.fixture
def assert_maps(frame):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in expected])
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    return assert_mapping


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(assert_maps):
    invalid = [None, "", " 7", "7\n", "7.0", "1e3", "٣", "+", str(2**63)]
    assert_maps(
        parse_integer,
        {"+7": 7, "007": 7, "-0": 0, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)},
    )


def test_parse_decimal_accepts_only_finite_values_in_standard_notation(assert_maps):
    invalid = [
        None,
        "NaN",
        "Infinity",
        "1e999",
        "7d",
        "0x1p3",
        "1,250",
        "$5",
        ".",
        "\t7",
    ]
    assert_maps(
        parse_decimal,
        {
            " 7 ": 7.0,
            "-.5": -0.5,
            "5.": 5.0,
            "1.25e+06": 1.25e6,
            **dict.fromkeys(invalid),
        },
    )


def test_repair_integer_rejects_ambiguous_or_lossy_conversions(assert_maps):
    repaired = {
        " 7": 7,
        "7.0": 7,
        "-1,250,000": -1_250_000,
        "1.2500e+06": 1_250_000,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid = [
        None,
        "7.5",
        "1,25",
        "85 m²",
        "NaN",
        "1e19",
        f"{2**63}.0",
        "7." + "0" * 20 + "1",
    ]
    assert_maps(repair_integer, repaired | dict.fromkeys(invalid))


def test_normalizes_integer_key_strings(assert_maps):
    assert_maps(
        plain_integer_text,
        {" +007.0 ": "7", "000": "0", "70": "70", "-7": None, "7.00": None, "": None},
    )


def test_range_index_is_exact_beyond_double_precision(assert_maps):
    lower_bounds = [-(2**63), 0, 2**62, 2**62 + 1]
    expected = {-(2**63): 0, -1: 0, 0: 1, 2**62 - 1: 1, 2**62: 2, 2**62 + 1: 3}
    assert_maps(lambda _: range_index("value", lower_bounds), expected, "bigint")


def test_split_fields_preserves_quoted_commas(assert_maps):
    assert_maps(
        split_fields,
        {
            "a,,b,": ["a", "", "b", ""],
            '"1,250", x,""': ["1,250", " x", ""],
            '",",': [",", ""],
        },
    )


def test_object_key_escaping_round_trip(assert_maps):
    keys = ["a/_b.csv", ".c", "img 12:30", "100%", "%41", "a+b%", "é€", "img._COPYING_"]
    assert_maps(percent_decoded, {escape_file_name(key): key for key in keys})
    assert not any(is_awkward(escape_file_name(key)) for key in keys)
    assert (escape_file_name("housing_1.csv"), escape_file_name("_b:")) == (
        "housing_1.csv",
        "%5Fb%3A",
    )


def test_list_price_handles_domain_bounds_overflow_and_nulls(frame):
    houses = frame(
        "size bigint, salary int, crime int, rooms int, bathrooms int, year int",
        [
            (50, 20, 1, 1, 1, 99),
            (990, 90, 10, 11, 11, 0),
            (2**62, 20, 1, 1, 1, 0),
            (50, None, 1, 1, 1, 0),
        ],
    )
    assert [row[0] for row in houses.select(list_price()).collect()] == [
        156_500,
        2_496_500,
        None,
        None,
    ]


def test_html_text_strips_markup(assert_maps):
    unclosed = "< " * 200_000 + "end"
    expected = {
        "<p>a</p><script>x<y</script>&amp;lt;": "a &lt;",
        "<br>": "",
        None: None,
        unclosed: unclosed,
    }
    assert_maps(html_text, expected)


def test_html_text_matches_multi_pass_reference_on_malformed_markup(assert_maps):
    def reference_html_text(page):
        for pattern in ("<script.*?</script>|<style.*?</style>", "<!--.*?-->", "<.*?>"):
            page = re.sub(f"(?ais){pattern}", " ", page)
        return " ".join(page.split())

    rng = Random(0)
    tokens = [
        "<script",
        "</SCRIPT>",
        "<Style",
        "</style>",
        "<!--",
        "-->",
        "<",
        ">",
        "a",
        "$1",
        "\\",
        "\n",
        "<ſtyle",
    ]
    pages = ("".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000))
    assert_maps(html_text, {page: reference_html_text(page) for page in pages})


def test_html_text_avoids_quadratic_time_on_unclosed_blocks(assert_maps):
    start = time.monotonic()
    assert_maps(
        html_text,
        {"<script>x <style></style><!-- y <b>" * 30_000: " ".join("x" * 30_000)},
    )
    assert time.monotonic() - start < 30


def test_ink_pixel_count_ignores_padding_bits():
    assert count_ink_pixels(decode_bitmap(b"P4\n9 2\n\xff\xff\x01\x7f")) == 10


def test_text_cells_exclude_margins():
    cells = (
        extract_text_cells(decode_bitmap(render_bitmap("AB", "C", margin=5)))
        .view("int64")
        .tolist()
    )
    assert cells == [[TYPEFACE["A"], TYPEFACE["B"]], [TYPEFACE["C"], 0]]


# These synthetic bitmaps are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [b"", b"P4\n8 1\n", b"P4\n8 1\n\0\0", b"P4\n0 0\n", b"P4 8 1 \0", b"P5\n8 1\n\0"],
)
def test_rejects_malformed_bitmaps(content):
    with pytest.raises(UnreadableObject):
        decode_bitmap(content)
