from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, raise_error, unix_micros

from swaymeter.functions import parsing
from swaymeter.functions.labels import threshold_label
from swaymeter.operators.cleaning import clean_readings, parse_valid_samples
from swaymeter.sources.lines import CSV_DIALECT, parse_csv_fields
from swaymeter.sources.tables import (
    RAW_READINGS_SCHEMA,
    RAW_SAMPLES_SCHEMA,
    create_small_dataframe,
)
from tests.support import collect_sorted_rows


def evaluate_expression(spark, values, expression, data_type="string") -> dict:
    return dict(
        create_small_dataframe(spark, [(value,) for value in values], f"v {data_type}")
        .select("v", expression)
        .collect()
    )


def test_to_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        ".5": 0.5,
        "5.": 5.0,
        " -1.5e-2 ": -0.015,
        "+3": 3.0,
        "007": 7.0,
        "1e-400": 0.0,
    }
    # Synthetic malformed values.
    invalid_values = [
        None,
        "",
        ".",
        "e5",
        "NaN",
        "inf",
        "1d",
        "2F",
        "0x1p3",
        "1 2",
        "\t1",
        "1\n",
    ]
    invalid_values += ["1e400", "-1e400", "−1", "9" * 3000 + "x"]
    expected = valid_cases | dict.fromkeys(invalid_values)
    assert evaluate_expression(spark, expected, parsing.to_number("v")) == expected


def test_epoch_unit_is_inferred_from_magnitude(spark):
    expected = {
        1500000005.409: 1500000005409000,
        1500000005409.0: 1500000005409000,
        10000000001.0: 10000000001000,
        0.0000015: 2,
        -0.0000004: 0,
        9214646399.0: 9214646399000000,
        9214646400.0: None,
        1e10: None,
        -1.0: None,
        1e300: None,
    }
    assert (
        evaluate_expression(
            spark, expected, unix_micros(parsing.from_epoch_mixed(col("v"))), "double"
        )
        == expected
    )


def test_parse_time_in_lenient_and_strict_modes(spark):
    expected = {"1970-01-01 00:00:01.000002Z": 1000002, "soon": None}
    expected |= {
        "1970-01-01 00:00:00.9999995": 10**6,
        "1970-01-01T01:00:00.000000499+01:00": 0,
        "1970-01-01": 0,
    }
    assert (
        evaluate_expression(spark, expected, unix_micros(parsing.parse_time("v")))
        == expected
    )
    invalid_values = [
        "1970-01-01",
        "1970-01-01T00:00:00",
        "2023-02-29 00:00:00",
        "1970-01-01 24:00:00",
        "1969-12-31 23:59:59",
    ]
    invalid_values += [
        "2262-01-01 00:00:00",
        "1970-01-01 00:00:00.",
        "1970-01-01 00:00:00.0000000001",
        "09/02/2024",
        "1725300000",
    ]
    expected_strict = {
        " 1970-01-01 00:00:01 ": 10**6,
        "1970-01-01 00:00:00.999999500": 10**6,
    } | dict.fromkeys(invalid_values)
    assert (
        evaluate_expression(
            spark, expected_strict, unix_micros(parsing.parse_time("v", strict=True))
        )
        == expected_strict
    )


def test_key_from_file_name_strips_only_exact_suffix(spark):
    expected = {
        "A_1_x.csv": "A_1",
        "_x.csv_x.csv": "_x.csv",
        "_x.csv": "",
        "A_X.csv": None,
        "A_x.csv.bak": None,
    }
    assert (
        evaluate_expression(spark, expected, parsing.key_from_file_name("v", "_x.csv"))
        == expected
    )


def test_threshold_is_inclusive_and_missing_readings_are_labelled_sober(spark):
    labels = evaluate_expression(
        spark, [0.08, 0.0799999, None, float("nan")], threshold_label("v"), "double"
    )
    assert list(labels.values()) == [1, 0, 0, 0]


def test_raw_time_strings_are_preserved_when_conversion_is_disabled(spark):
    samples_df = create_small_dataframe(
        spark,
        [
            (time, "P", "1", "2", "3")
            for time in ("1500000005000", " soon", "NaN", None)
        ],
        RAW_SAMPLES_SCHEMA,
    )
    readings_df = create_small_dataframe(
        spark,
        [("P_clean_TAC.csv", 1, time, "0.1") for time in ("1.5e1", "n/a")],
        RAW_READINGS_SCHEMA,
    )
    assert collect_sorted_rows(parse_valid_samples(samples_df, convert_time=False)) == [
        ("P", " soon", 1, 2, 3),
        ("P", "1500000005000", 1, 2, 3),
    ]
    assert collect_sorted_rows(clean_readings(readings_df, convert_time=False)) == [
        ("P", None, 0.1, 1),
        ("P", "1.5e1", 0.1, 1),
    ]


def test_parse_time_skips_regex_replacement_for_stage_file_format(spark, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_replace", lambda text, *_: raise_error(text).cast("string")
    )
    expected = {
        " 1970-01-01 00:00:01 ": 10**6,
        "1970-01-01 00:00:00.0000014": 1,
        "1970-01-01 00:00:00.000001500": 2,
    }
    expected |= {"1969-12-31 23:59:59.5": -500_000, "2023-02-29 00:00:00": None}
    assert (
        evaluate_expression(spark, expected, unix_micros(parsing.parse_time("v")))
        == expected
    )


def test_parse_csv_fields_matches_from_csv(spark):
    # Synthetic CSV edge cases.
    lines = [
        "a,b,c",
        "a",
        ",",
        "a,,c,",
        " a , ,\tc\t",
        "#a,b",
        "a,b,c,d,e",
        '"a,b",c',
        'a"b,"",c',
        "\0a,b",
        "ä\\,€,'",
    ]
    reference_expr = from_csv("v", "one string, two string, three string", CSV_DIALECT)
    assert evaluate_expression(
        spark, lines, parse_csv_fields("v", ["one", "two", "three"])
    ) == evaluate_expression(spark, lines, reference_expr)
