import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions.payload import Payload, with_parsed_json, upsert_json_fields
from blotter.schemas import AMOUNT, STRING, record
from tests.builders import make_df, collect_column


def parse_json_texts(spark, *texts):
    return with_parsed_json(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )


def parse_field_values(spark, *values):
    return parse_json_texts(spark, *[f'{{"x": {value}}}' for value in values])


def test_parsing_requires_exactly_one_json_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        " ",
        "{",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{'a': 1}",
    ]
    valid = [" {} ", "null", "17", '"text"', "[1, 2]"]
    present = collect_column(
        parse_json_texts(spark, *malformed, *valid), Payload().present
    )
    assert present == [False] * len(malformed) + [True] * len(valid)
    json_types = collect_column(parse_json_texts(spark, *valid), Payload().json_type)
    assert json_types == ["object", "null", "number", "string", "array"]


def test_distinguishes_missing_null_and_wrong_type_values(spark):
    df = parse_json_texts(
        spark, "{}", '{"x": null}', '{"x": "5"}', '{"x": true}', '{"x": 5}', '{"X": 5}'
    )
    x = Payload()["x"]
    assert collect_column(df, x.json_type) == [
        None,
        "null",
        "string",
        "boolean",
        "number",
        None,
    ]
    assert collect_column(df, x.string) == [None, None, "5", None, None, None]
    assert collect_column(df, x.compare(">", 0)) == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]


def test_compares_numbers_of_any_magnitude_without_rounding(spark):
    numbers = [
        "1000000",
        "1e6",
        "1000000.0000000000000001",
        "999999.99999999999",
        "1e99",
    ]
    df = parse_field_values(spark, *numbers)
    x = Payload()["x"]
    assert collect_column(df, x.compare(">", 10**6)) == [
        False,
        False,
        True,
        False,
        True,
    ]
    assert collect_column(df, x.compare("=", 10**6)) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert collect_column(
        parse_field_values(spark, "1e-99", "-0.0"), x.compare(">", 0)
    ) == [True, False]


def test_decode_accepts_numbers_and_plain_decimal_strings(spark):
    df = parse_field_values(
        spark, "1.00005", '"-1.00005"', "2.5e2", '"2.5e2"', "true", "1e14", '"7."'
    )
    (amount,), (text,) = Payload().decode(record(x=AMOUNT)), Payload().decode(
        record(x=STRING)
    )
    assert collect_column(df, amount) == [
        Decimal("1.0001"),
        Decimal("-1.0001"),
        250,
        *[None] * 4,
    ]
    assert collect_column(parse_field_values(spark, "70413", "true", "null"), text) == [
        "70413",
        "true",
        None,
    ]


def test_keys_are_literal_and_json_paths_resolve_nested_values(spark):
    df = parse_json_texts(
        spark, '{"a.b": "flat", "a": {"b": "nested", "c": ["first"]}}'
    )
    assert collect_column(df, Payload()["a.b"].string) == ["flat"]
    assert collect_column(df, Payload().at("$.a.b").string) == ["nested"]
    assert collect_column(df, Payload().at("$.a.c[0]").string) == ["first"]


def test_upsert_overwrites_matching_fields_and_preserves_others(spark):
    texts = [
        ' {"z": 1.50, "n": null} ',
        '{"note": 1, "k": [true]}',
        '{"note": 1}',
        "{ }",
    ]
    df = parse_json_texts(spark, *texts)
    merged = collect_column(
        df, upsert_json_fields(F.col("text"), Payload(), {"note": F.lit("new")})
    )
    assert merged[0] == '{"z": 1.50, "n": null,"note":"new"}'
    assert list(map(json.loads, merged[1:])) == [
        {"k": [True], "note": "new"},
        {"note": "new"},
        {"note": "new"},
    ]


@pytest.mark.parametrize("escaped", [False, True])
def test_preserves_non_ascii_text_at_every_nesting_level(spark, escaped):
    original = {
        "börse": '["Zürich"]',
        "n": 1.5,
        "fees": {"kinds": ["€", None]},
        "note": "old",
    }
    df = parse_json_texts(spark, json.dumps(original, ensure_ascii=escaped))
    payload = Payload()
    assert collect_column(df, payload["börse"].string) == ['["Zürich"]']
    assert collect_column(df, payload["börse"][0].text) == [None]
    assert collect_column(df, payload.at("$.fees.kinds[0]").string) == ["€"]
    (merged,) = collect_column(
        df, upsert_json_fields(F.col("text"), payload, {"note": F.lit("neü")})
    )
    assert json.loads(merged) == original | {"note": "neü"}


def test_struct_fields_can_be_selected_after_parsing(spark, tmp_path):
    nested = F.struct(
        F.lit("a").alias("a"), F.lit("b").alias("b"), F.lit("{}").alias("text")
    )
    spark.range(1).select(nested.alias("s")).write.parquet(str(tmp_path / "rows"))
    df = with_parsed_json(spark.read.parquet(str(tmp_path / "rows")), "s.text")
    assert tuple(df.select("s.a", "s.b", Payload().present).first()) == ("a", "b", True)
