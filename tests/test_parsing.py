"""Tests for parsing dump lines into attributes, features and tags. Malformed lines are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from segmentry.bounded import create_small_df
from segmentry.functions.masks import apply_mask, mask_combinations
from segmentry.functions.tags import tag_list
from segmentry.functions.values import to_day, to_integer, to_number
from segmentry.operators.attributes import (
    explode_attributes,
    extract_attributes,
    has_attributes,
)
from segmentry.operators.posts import question_table
from segmentry.operators.scaling import fit_spaces
from segmentry.operators.users import user_features
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.made_up import dump, make_dump_line, format_tags

USER_XML_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    make_dump_line(
        Reputation=1,
        CreationDate="2008-07-31T00:00:00.000",
        LastAccessDate="2016-12-24T23:59:59.000",
        AccountId=-1,
    ),
    make_dump_line(
        Reputation=100,
        CreationDate="2016-12-15",
        LastAccessDate="2017-01-01",
        Views=50,
        UpVotes=20,
        AccountId=12,
    ),
    make_dump_line(
        AccountId="Empty",
        Reputation=51,
        CreationDate="",
        LastAccessDate="2016-12-25T10:00",
        Views="",
        UpVotes=10,
    ),
    make_dump_line(Id=4, Reputation="not checked"),
    make_dump_line(Id=5, AccountId="", Reputation="not checked"),
    None,
]

FUZZ_FRAGMENTS = [
    "Id",
    "Tags",
    "xId",
    "id",
    "=",
    '"',
    '="',
    '" ',
    " ",
    "\t",
    "é",
    "7",
    "\u2028",
    "$1\\",
    "<row",
]
FUZZ_FRAGMENTS += ['Id="', ' Id="', ' Tags="', '" Id="', '" Tags="']


def apply_conversion(spark, convert, texts):
    converted_df = create_small_df(
        spark, [(text,) for text in texts], "text string"
    ).select("text", convert(col("text")))
    return dict(converted_df.collect())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_attribute_extraction_matches_reference_parser(spark, rng):
    lines = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(25))) for _ in range(2000)
    ]
    expected = dict(enumerate(map(brute_force.attributes, lines), start=1))
    for names in (["Id", "Tags"], ["Id", "Tags", "xId", "id", "7", "é"]):
        column_map = dict(zip("abcdef", names))
        actual = extract_attributes(dump(spark, *lines), **column_map).select(
            "line_no", *column_map, has_attributes()
        )
        assert_same_rows(
            actual,
            [(n, *map(attrs.get, names), bool(attrs)) for n, attrs in expected.items()],
        )
    exploded_df = explode_attributes(dump(spark, *lines)).drop("repeated")
    assert_same_rows(
        exploded_df,
        [(n, *pair) for n, attrs in expected.items() for pair in attrs.items()],
    )


def test_extract_attributes_handles_very_long_lines(spark):
    lines = [
        'a="b" ' * 100_000 + 'Id="1"',
        "x" * 500_000 + ' Id="2"',
        make_dump_line(Body="=" * 500_000, Id=3),
        '"' * 100_000,
    ]
    assert_same_rows(
        extract_attributes(dump(spark, *lines), id="Id").select("id"),
        [("1",), ("2",), ("3",), (None,)],
    )


def test_to_number_parses_valid_values_and_nulls_invalid(spark):
    valid = {
        "7": 7,
        "-3": -3,
        "+5": 5,
        " 31 ": 31,
        "1.5": 1.5,
        ".5": 0.5,
        "5.": 5,
        "2E1": 20,
        "1e-999": 0,
        "007": 7,
    }
    invalid = [
        "",
        " ",
        "-",
        ".",
        "1e",
        "n/a",
        "1,024",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "٣",
        "\t1",
        "1\n",
    ]
    assert apply_conversion(
        spark, to_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_to_integer_parses_valid_values_and_nulls_invalid(spark):
    valid = {"0": 0, "-7": -7, "007": 7, "9" * 18: 10**18 - 1}
    invalid = ["", "+7", " 7", "7.0", "1" * 19, "#7", None]
    assert apply_conversion(
        spark, to_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_to_day_parses_valid_values_and_nulls_invalid(spark):
    valid = {
        "2016-02-29": date(2016, 2, 29),
        "2014-03-07T23:00:00-05:00": date(2014, 3, 7),
        "1582-10-10?": date(1582, 10, 10),
    }
    invalid = [
        "",
        "2016",
        "2015-02-29",
        "2016-13-01",
        "2014-3-7T10:00",
        " 2014-03-07",
        "0000-01-01",
        "07/03/2014",
    ]
    assert apply_conversion(spark, to_day, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_tag_list_extracts_and_lowercases_tags(spark):
    expected = {
        format_tags("Java", "java", "C#"): ["java", "java", "c#"],
        format_tags("", " php"): ["", " php"],
        format_tags(""): [""],
        format_tags("GRÖẞE", "ΟΔΟΣ", "İ"): ["größe", "οδος", "i̇"],
        "&lt;a&lt;b&gt&lt;unclosed": ["a&lt;b"],
        "<java>&LT;php&GT;": [],
        None: [],
    }
    assert apply_conversion(spark, tag_list, expected) == expected


def test_mask_selection_combinations_and_validation():
    assert apply_mask("101", "abc") == ("a", "c")
    assert mask_combinations(2, 3) == ["110", "101", "011"]
    for mask in ("000", "10", "1011", "1x1"):
        with pytest.raises(ValueError, match="a mask has 3 digits"):
            apply_mask(mask, "abc")


def test_user_features(spark):
    expected = [
        (3, "-1", 1, 3069, 1, 0, 0, 0),
        (4, "12", 100, 10, -7, 50, 20, 0),
        (5, "Empty", 51, 0, 0, 0, 10, 0),
    ]
    assert user_features(dump(spark, *USER_XML_LINES)).collect() == expected


def test_idle_days_are_relative_to_as_of_date(spark):
    actual = user_features(
        dump(spark, *USER_XML_LINES), "001000", as_of=date(2017, 1, 1)
    )
    assert [user.idle_days for user in actual.collect()] == [8, 0, 7]


def test_scaling_divides_by_max_and_preserves_all_zero_features(spark):
    users_df = user_features(dump(spark, *USER_XML_LINES), "100111")
    scaled_df = fit_spaces(users_df, ["100111"])["100111"].points(users_df)
    assert [user.features for user in scaled_df.collect()] == [
        [0, 0, 0, 0],
        [0.99, 1, 1, 0],
        [0.5, 0, 0.5, 0],
    ]


def test_scaling_bounds_exclude_dropped_rows_per_mask(spark):
    lines_df = dump(
        spark,
        make_dump_line(AccountId=1, Reputation=2, Views=3),
        make_dump_line(AccountId=2, Reputation=90, Views="n/a"),
    )
    spaces = fit_spaces(
        user_features(lines_df, "100100", "100010", on_error="drop"),
        ["100100", "100010"],
    )
    assert {mask: space.bounds.high for mask, space in spaces.items()} == {
        "100100": (2, 3),
        "100010": (90, 0),
    }


@pytest.mark.parametrize(
    ("attribute", "value"), [("Views", "NaN"), ("CreationDate", "2016-02-30T00:00:00")]
)
def test_invalid_value_raises_or_drops_row_only_for_selected_features(
    spark, attribute, value
):
    lines_df = dump(
        spark,
        make_dump_line(AccountId=1, Reputation=5),
        make_dump_line(AccountId=2, **{attribute: value}),
    )
    with pytest.raises(
        Exception, match=f"bad {attribute} value '{value}' for AccountId 2"
    ):
        user_features(lines_df).count()
    assert user_features(lines_df, on_error="drop").count() == 1
    assert user_features(lines_df, "100011").count() == 2


def test_question_table_filters_posts_and_flags_languages(spark):
    lines = [
        make_dump_line(
            Id=1, PostTypeId=1, OwnerUserId=7, Tags=format_tags("Java", "java", "scala")
        ),
        make_dump_line(Id=2, PostTypeId=2, OwnerUserId=7, Tags=format_tags("php")),
        make_dump_line(
            Id=3,
            PostTypeId=1,
            OwnerUserId=8,
            Tags=format_tags("javascript"),
            Body=format_tags("java"),
        ),
        make_dump_line(OwnerUserId=9, Tags=format_tags("php")),
        make_dump_line(Id=5, PostTypeId=1, Tags=format_tags("java")),
        make_dump_line(Id=6, PostTypeId="", OwnerUserId=9),
        make_dump_line(Id=7, PostTypeId="01", OwnerUserId=9),
        '<row Id="8" PostTypeId="2" Body="a & b" OwnerUserId="1" OwnerUserId="10" PostTypeId="1" Tags="&lt;php&gt;',
        make_dump_line(
            Id=9, Title="why OwnerUserId=", OwnerUserId=11, Tags=format_tags("scala")
        ),
    ]
    expected = [
        (1, "1", "7", 1, 1, 0),
        (3, "3", "8", 0, 0, 0),
        (4, None, "9", 0, 0, 1),
        (8, "8", "10", 0, 0, 0),
    ]
    assert question_table(dump(spark, *lines)).collect() == [
        *expected,
        (9, "9", "11", 1, 0, 0),
    ]
