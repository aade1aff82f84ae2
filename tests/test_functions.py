"""Tests for column expressions. All malformed values are synthetic."""

import csv
import io
import itertools
import re
import sys
from datetime import date
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, get, transform
from matchrank.functions.csv_text import (
    cell_text,
    first_record,
    split_raw_cells,
    records,
)
from matchrank.functions.numbers import comparable, two_decimals
from matchrank.functions.parsing import parse_date, parse_id, parse_score
from matchrank.functions.text import WHITE_SPACE, blank_as_null, strip


def assert_maps(spark, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = spark.createDataFrame(
        pa.table({"position": range(len(expected)), "value": list(expected)})
    )
    # Repartition so the optimizer cannot evaluate the expression at planning time and generated code is tested.
    output_rows = sorted(
        input_df.repartition(2).select("position", column_fn(col("value"))).collect()
    )
    assert dict(zip(expected, [row[1] for row in output_rows], strict=True)) == expected


def texts(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def parse_decimal(text):
    return (
        Fraction(text)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
        else None
    )


def test_parse_score(spark):
    valid = {
        "064": 64,
        "+64": 64,
        "64.": 64,
        ".5": 0.5,
        "640E-1": 64,
        "-1": -1,
        "\t\v64\r\n": 64,
        "9" * 30: 1e30,
    }
    invalid = [None, "NaN", "Infinity", "64d", "1f", "64,0", "forfeit", "1e999", "0x10"]
    unsupported_chars = ["\u0666\u0664", "\xa064", "\x0164"]
    assert_maps(spark, parse_score, valid | dict.fromkeys(invalid + unsupported_chars))


def test_score_and_id_parsing_match_reference_on_all_short_strings(spark):
    values = {text: parse_decimal(text) for text in texts("02.e-+ ", 5)}
    assert_maps(
        spark,
        parse_score,
        {
            text: None if value is None else float(value)
            for text, value in values.items()
        },
    )
    integers = {
        text: value
        for text, value in values.items()
        if value is not None and value % 1 == 0
    }
    assert_maps(
        spark,
        parse_id,
        dict.fromkeys(values)
        | {text: n for text, n in integers.items() if abs(n) < 2**63},
    )


def test_parse_id_is_exact_up_to_64_bits(spark):
    valid = {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 50 + "7": 7,
    }
    invalid = [None, "T12", str(2**63), "12." + "0" * 40 + "1", "123456789012345678.5"]
    invalid += [f"1e{sign}{'9' * digits}" for sign in "+-" for digits in (2, 8, 9, 11)]
    assert_maps(
        spark,
        parse_id,
        valid | {"0e99999999999": 0, "5." + "0" * 5000: 5} | dict.fromkeys(invalid),
    )


def test_parse_date(spark):
    valid = {
        "3/9/2023": date(2023, 3, 9),
        "02/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_formats = [None, "TBD", "2023-03-09", "3/9/23", " 3/9/2023", "3/9/2023\n"]
    invalid_dates = ["2/29/2023", "13/1/2023", "0/1/2023", "1/1/0000"]
    assert_maps(
        spark, parse_date, valid | dict.fromkeys(invalid_formats + invalid_dates)
    )


def test_whitespace_matches_unicode_definition(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {
            chr(codepoint)
            for codepoint in range(sys.maxunicode)
            if chr(codepoint).isspace()
        }
        - separators
    )
    samples = texts("a~\xe0 \t\xa0\u3000\u200b", 3) + [f"{WHITE_SPACE}a b{WHITE_SPACE}"]
    assert_maps(spark, strip, {text: text.strip() for text in samples})
    assert_maps(
        spark, blank_as_null, {text: text if text.strip() else None for text in samples}
    )


def test_margin_rounding_matches_numpy(spark):
    margins = np.arange(-3000, 3000) / 1000
    assert_maps(
        spark, two_decimals, dict(zip(margins, np.round(margins, 2), strict=True))
    )
    assert_maps(
        spark, lambda margin: two_decimals(margin).cast("string"), {-0.001: "0.0"}
    )


def test_comparable_ignores_floating_point_noise(spark):
    assert_maps(spark, comparable, {0.1 + 0.2: 0.3, -1e-12: 0, 2e-9: 2e-9})
    assert_maps(
        spark,
        comparable,
        {1.0000000025 + noise: 1.000000002 for noise in (-1e-15, 0, 1e-15)},
    )


def test_records_skips_leading_bom_and_blank_lines(spark):
    expected = {
        "": [],
        "\ufeff": [],
        "\ufeffa\r\n \t\n\nb\rc\n,\n\ufeff": ["a", "b\rc", ",", "\ufeff"],
    }
    assert_maps(spark, records, expected)


def test_first_record_matches_first_element_of_records(spark):
    expected = dict.fromkeys(texts("\ufeffa \r\n", 5), True) | {
        "\n" * 100_000 + "a" * 100_000: True
    }
    assert_maps(
        spark,
        lambda text: first_record(text).eqNullSafe(get(records(text), 0)),
        expected,
    )


def test_cell_parsing_round_trips_csv_writer_output(spark):
    expected = {}
    for cells in [
        *itertools.product(texts('a", \\', 2), repeat=2),
        ['"long", ' * 50_000, "x"],
    ]:
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="", quoting=quoting).writerow(cells)
            expected[buffer.getvalue()] = [cell or None for cell in cells]
    assert_maps(
        spark, lambda record: transform(split_raw_cells(record), cell_text), expected
    )
