"""Tests that compare column expressions with known results and Python's standard library parsers."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from tests.support import create_df
from tieout.functions import amounts, dates, delimited, payloads, text

VALUE_COLUMN = "value"


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in values])
    return dict(df.select(VALUE_COLUMN, column_fn(F.col(VALUE_COLUMN))).collect())


def assert_function_results(spark, column_fn, cases, data_type="string"):
    assert evaluate(spark, column_fn, cases, data_type) == cases


def test_strip_matches_python_strip(spark):
    characters = [
        chr(code)
        for code in [
            *range(0x100),
            *range(0x1670, 0x1690),
            *range(0x1FF0, 0x2070),
            0x3000,
            0xFEFF,
        ]
    ]
    samples = [
        pattern.replace("_", character)
        for character in characters
        for pattern in ("_", "_a", "a_", "__a__b__")
    ]
    assert_function_results(
        spark, text.strip, {sample: sample.strip() for sample in samples}
    )


def test_strip_handles_long_internal_whitespace(spark):
    expected = "a" + " " * 300_000 + "b"
    assert_function_results(spark, text.strip, {f" {expected}\n": expected})


def test_reference_key(spark):
    cases = {
        None: None,
        "": None,
        "NA": None,
        "null": None,
        "na": "na",
        " NA": "NA",
        " \t": "",
        "007": "007",
        "a b\n": "a b",
    }
    assert_function_results(spark, text.reference_key, cases)


def test_zero_pad_matches_zfill(spark):
    codes = ["", "7", "12", "123", "1234", "-5", "+7", "-", "-12", " 7", "HQ", "5-"]
    assert_function_results(
        spark,
        lambda col: text.zero_pad(col, 3),
        {code: code.zfill(3) for code in codes},
    )


def test_padded_branch_leaves_missing_branches_null(spark):
    assert_function_results(
        spark, text.padded_branch, {None: None, "": None, "NA": None, "7": "007"}
    )


def test_loose_key(spark):
    assert_function_results(
        spark,
        text.loose_key,
        {"mb-0012": "MB0012", "00 712": "712", "0-0": "", "ßıx": "X"},
    )


def test_try_parse_comma_amount_parses_valid_input_and_returns_null_otherwise(spark):
    valid = {
        "1.234,56": "1234.56",
        "1234.56": "123456",
        ",5": "0.5",
        "5,": "5",
        "\xa0+2,005 ": "2.01",
        "-2,005": "-2.01",
        "1,5E+07": "15000000",
        "0e999": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
        "0" * 60 + "1": "1",
        "9" * 16 + ",994": "9" * 16 + ".99",
    }
    invalid = [
        None,
        "",
        "-",
        "nan",
        "inf",
        "1_000",
        "(5,00)",
        "1,2,3",
        "1d",
        "١",
        "1e999999999",
        "9" * 16 + ",995",
    ]
    expected = {
        raw_value: Decimal(number) for raw_value, number in valid.items()
    } | dict.fromkeys(invalid)
    assert_function_results(spark, amounts.try_parse_comma_amount, expected)


def test_try_parse_amount_accepts_decimal_comma_or_point(spark):
    expected = Decimal("1234.56")
    assert_function_results(
        spark,
        amounts.try_parse_amount,
        {"1.234,56": expected, "1234.56": expected, "1.234.567": None, "1e3": None},
    )


def test_try_parse_date_requires_exact_format_and_valid_date(spark):
    invalid = [
        "2024-02-30",
        "01-06-2024",
        "2024-03",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T",
        "24-03-01",
    ]
    assert_function_results(
        spark,
        dates.try_parse_date,
        {
            "2024-3-1": date(2024, 3, 1),
            "2024-02-29": date(2024, 2, 29),
            **dict.fromkeys(invalid),
        },
    )


def test_try_parse_time_requires_exact_format_and_valid_timestamp(spark):
    valid = {
        "2024-03-10 02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "31/05/2024 09:30": datetime(2024, 5, 31, 9, 30),
    }
    invalid = [
        "2024-05-31",
        "2024-05-31 24:00:00",
        "2024-05-31 23:59:60",
        "2024-05-31 09:30:00.1234567",
        "30/02/2024 09:30",
    ]
    assert_function_results(spark, dates.try_parse_time, valid | dict.fromkeys(invalid))


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 44, 59, 999999)
    assert_function_results(
        spark,
        lambda col: dates.truncate_to_slot(col, 15),
        {dst_gap_ts: datetime(2024, 3, 10, 2, 30)},
        "timestamp_ntz",
    )
    expected_micros = {
        dst_gap_ts: 1710038699999999,
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
    }
    assert_function_results(spark, dates.epoch_micros, expected_micros, "timestamp_ntz")


def test_slot_length_must_divide_hour_evenly():
    with pytest.raises(ValueError):
        dates.truncate_to_slot(None, 7)


def test_floor_div_is_exact(spark):
    assert_function_results(
        spark,
        lambda col: dates.floor_div(col, 7),
        {n: n // 7 for n in (-8, -7, -1, 0, 6, 2**62 + 1)},
        "long",
    )


def _generate_mutated_payloads():
    """Generate JSON payloads for fuzz testing, most of them deliberately malformed."""
    rng = random.Random(0)
    seed_payloads = [
        '{"a":"x","b":{"a":[1,{"c":null}]},"a":"y\\n\\u00e9"}',
        ' {"b": true, "a": 120, "A": "z"}\r\n',
        '{"a":"kept","\\u0061":null}',
        '{"b":"}","_end_mark":"x","a":"{\\"a\\":1}"}',
        '{"_parser_fault":"x","a":""}',
        '[{"a":1}]',
        "{ }",
        '"a"',
        "null",
    ]
    tokens = [*"{}[]\",:\\' \t0x", "NaN", "},{", "//", "} ", "],", "\x00"]
    mutated = set(seed_payloads)
    for _ in range(6000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(payload))
            payload = (
                payload[:offset]
                + rng.choice(["", *tokens])
                + payload[offset + rng.choice([0, 0, 1, 99]) :]
            )
        mutated.add(payload)
    return sorted(mutated)


def _parse_strict_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return payloads.INVALID, {}
    return (
        (payloads.OBJECT, value)
        if isinstance(value, dict)
        else (payloads.NOT_OBJECT, {})
    )


def test_unpack_payload_matches_strict_python_json_parsing(spark):
    df = create_df(
        spark,
        "payload string",
        [(payload,) for payload in _generate_mutated_payloads()],
    )
    for payload, state, actual in df.select(
        "payload", payloads.unpack_payload(F.col("payload"), ["a"])
    ).collect():
        expected_state, expected_fields = _parse_strict_json(payload)
        expected = expected_fields.get("a")
        assert state == expected_state, payload
        assert (
            actual
            if actual is None or isinstance(expected, str)
            else json.loads(actual)
        ) == expected, payload


def test_unpack_payload_preserves_numeric_literals(spark):
    numbers = [
        "12345678901234567890.5",
        "1e999",
        "-1E+999",
        "1e-999",
        "0.10",
        "123456789012345678901234567890",
    ]
    cases = {
        f'{{"b":"\\" 2.5","a":7.0,"c":[1.5],"a": {number} }}': number
        for number in numbers
    }
    cases |= {'{"a":"1.50"}': "1.50", '{"a":"\\"Infinity\\""}': '"Infinity"'}
    df = create_df(spark, "payload string", [(payload,) for payload in cases])
    unpacked_df = df.select("payload", payloads.unpack_payload(F.col("payload"), ["a"]))
    assert dict(unpacked_df.select("payload", "a").collect()) == cases


def test_unpacking_decimal_field_preserves_other_fields_and_nested_numbers(spark):
    nested_json = '{"|":[0.10,"|7|",-1E+999,"",true,null],"q\\"|":{"a":1.50}}'
    cases = {
        '"|a|"': "|a|",
        '"7|"': "7|",
        '""': "",
        "false": "false",
        "null": None,
        "12": "12",
        nested_json: nested_json,
    }
    df = create_df(
        spark,
        "payload string",
        [(f'{{"a":2.50,"|b":1,"\\u0062":{raw_value}}}',) for raw_value in cases],
    )
    unpacked_df = df.select(
        payloads.unpack_payload(F.col("payload"), ["a", "b", "absent"])
    )
    assert unpacked_df.collect() == [
        (payloads.OBJECT, "2.50", expected, None) for expected in cases.values()
    ]
    assert (
        df.select(payloads.unpack_payload(F.col("payload"), ["b"])).collect()[-1].b
        == nested_json
    )


def test_typed_members_returns_json_types(spark):
    payload = '{"s":"7","n":-7e2,"b":false,"z":null,"o":{"x":1,"x":"\\""},"\\u0061":["s"],"":""}'
    field_types = evaluate(spark, payloads.typed_members, [payload])[payload]
    assert dict(field_types) == {
        "s": "string",
        "n": "number",
        "b": "boolean",
        "z": "null",
        "o": "object",
        "a": "array",
        "": "string",
    }


@pytest.mark.parametrize("separator", [";", ",", "\t", "|", "\\", "^"])
def test_split_fields_round_trips_csv_writer_output(spark, separator):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(
                rng.choices(
                    ['"', "\n", "\r", "\\", " ", "a", separator], k=rng.randint(0, 4)
                )
            )
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    cases['"' + 'a""' * 50_000 + '"'] = ['a"' * 50_000]
    assert_function_results(
        spark,
        lambda col: transform(
            delimited.split_fields(col, lit(separator)), delimited.unquote
        ),
        cases,
    )
