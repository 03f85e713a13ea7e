"""Tests for page JSON and numeric parsing. All malformed JSON here is synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from assaylake.functions import numbers, page_json, paging
from assaylake.schemas import ACTIVITY_FIELDS, CONTENT_FIELDS
from tests.helpers import INF, NAN, collect_dicts, make_df, page, make_raw_record

NULL_FIELDS = dict.fromkeys(ACTIVITY_FIELDS)

# Strings biased toward characters that have special meaning in JSON.
TRICKY_TEXT = st.text('ab1.50e-: "\\{}[],\n\té\N{TEST TUBE}', max_size=12)
RECORDS = st.fixed_dictionaries(
    {},
    optional={
        "activity_id": st.none() | st.integers(-(2**63), 2**63 - 1),
        "extra": st.dictionaries(st.sampled_from(ACTIVITY_FIELDS), st.floats(0, 1e30)),
        **dict.fromkeys(CONTENT_FIELDS, st.none() | TRICKY_TEXT),
    },
)


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    results = collect_dicts(df.select("text", column_fn(col("text")).alias("result")))
    return {row["text"]: row["result"] for row in results}


def test_is_json_accepts_only_a_single_complete_value(spark):
    valid = ["{}", "[]", "null", "7", '"text"', " true\n"]
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "[1,]",
        "<html>",
        "01",
    ]
    valid += ["[NaN, Infinity, -Infinity]", '"+INF"', '["\\"", "-INF"]']
    invalid += [
        '{"v":+INF}',
        "[-INF]",
        "[+Infinity]",
        '1],"x":[1',
        '1],"values":[1',
        "1]}}",
    ]
    results = apply_to_texts(spark, page_json.is_json, valid + invalid)
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_page_must_be_an_object_with_an_activities_array(spark):
    expected = {
        page(): 0,
        page(1, 2): 2,
        '{"activities": [1, null, "x", [], {}]}': 5,
        '{"activities": [""]}': 1,
        '{"activities": null}': None,
        '{"activities": {}}': None,
        '{"activities": ""}': None,
        '{"activities": "[]"}': None,
        '{"Activities": []}': None,
        '{"inner": {"activities": []}}': None,
        '[{"activities": []}]': None,
        page(1)[:-1]: None,
        page(1) + "}": None,
        '{"activities":[]}],"x":[1': None,
        '{"activities":[]}]},"x":{"values":[1': None,
        '{"activities":[{"standard_value":+INF}]}': None,
    }
    assert apply_to_texts(spark, page_json.count_records, expected) == expected
    sizes = apply_to_texts(
        spark, lambda text: array_size(page_json.raw_records(text)), expected
    )
    assert sizes == expected


@pytest.mark.parametrize("field", ["standard_value", "document_id"])
def test_unquoted_numbers_are_preserved_verbatim(spark, field):
    literals = [
        "1.50",
        "1e3",
        "1E+3",
        "-0",
        "0",
        "-7",
        "12",
        "0.00001",
        "9" * 30,
        "NaN",
    ]
    pages = {f'{{"activities": [{{"{field}" :\n {text}}}]}}': text for text in literals}
    assert (
        apply_to_texts(spark, lambda text: page_json.raw_records(text)[0][field], pages)
        == pages
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(RECORDS, max_size=4), min_size=5, max_size=12), st.booleans())
def test_records_round_trip_through_silver_page(spark, pages, ensure_ascii):
    def normalize_record(record):
        fields = {name: record.get(name) for name in ACTIVITY_FIELDS}
        standard_type = fields["standard_type"]
        return fields | {"standard_type": standard_type and standard_type.upper()}

    def round_trip(text):
        return page_json.silver_records(
            page_json.to_silver_page(page_json.raw_records(text))
        )

    expected = {
        json.dumps({"activities": records}, ensure_ascii=ensure_ascii): list(
            map(normalize_record, records)
        )
        for records in pages
    }
    assert apply_to_texts(spark, round_trip, expected) == expected


def test_silver_page_is_compact_json_with_explicit_nulls(spark):
    def encode(text):
        return page_json.to_silver_page(page_json.raw_records(text))

    sparse = {"activity_id": 2**40, "standard_units": "é/\n"}
    text = json.dumps([NULL_FIELDS | sparse], separators=(",", ":"), ensure_ascii=False)
    assert apply_to_texts(spark, encode, [page(), page(sparse)]) == {
        page(): "[]",
        page(sparse): text,
    }


def test_parsers_apply_field_mapping(spark):
    record = make_raw_record(compound="C9")
    field_mapping = {"molecule_id": "compound"}
    parsers = {
        page(record): page_json.raw_records,
        json.dumps([record]): page_json.silver_records,
    }
    for text, parse in parsers.items():
        parsed = apply_to_texts(
            spark, lambda body, parse=parse: parse(body, field_mapping), [text]
        )
        assert parsed[text] == [make_raw_record(molecule_id="C9")]
    with pytest.raises(ValueError, match="not activity fields"):
        page_json.raw_records(col("text"), {"colour": "color"})


def test_validates_and_parses_numeric_strings(spark):
    valid = {
        " 7 ": 7.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E3": -1e3,
        "1e999": INF,
        "-Infinity": -INF,
    }
    valid |= {"INF": INF, "nan": NAN, "-NaN": NAN, "+nan": NAN, None: None}
    invalid = [
        "",
        " ",
        ">10",
        "5,5",
        "30 nM",
        "5d",
        "1f",
        "0x10",
        "1_000",
        ".",
        "1e",
        "7\n",
        "٣",
    ]
    texts = [*valid, *invalid]
    assert apply_to_texts(spark, numbers.is_invalid_number, texts) == {
        t: t in invalid for t in texts
    }
    for text, number in apply_to_texts(spark, numbers.to_number, texts).items():
        assert repr(number) == repr(valid.get(text))


def test_matches_page_files_and_extracts_page_numbers(spark):
    page_numbers = {"page_1.json": 1, "page_10.json": 10}
    misnumbered_files = ["page_0.json", "page_01.json", "page_1_old.json", "page_.json"]
    non_page_files = [
        "Page_1.JSON",
        "page_1.json.tmp",
        "page_1.json\n",
        "combined.json",
    ]
    names = [*page_numbers, *misnumbered_files, *non_page_files]
    assert apply_to_texts(spark, paging.page_number, names) == {
        name: page_numbers.get(name) for name in names
    }
    matches = apply_to_texts(spark, paging.is_page_file, names)
    assert matches == {name: name not in non_page_files for name in names}
