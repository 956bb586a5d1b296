"""Tests for order file ingestion using synthetic lines, most of them deliberately malformed."""

import csv
import re
from datetime import date
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, StringType

from fulfil.jobs.cleaning import ingest_files
from fulfil.operators.order_files import parse_lines
from fulfil.sources.schemas import ORDER_FILE_LINES
from tests.builders import make_df, order, collect_sorted_rows


def make_csv_line(**fields):
    return ",".join(map(str, order(**fields).values()))


def make_lines_df(spark, **lines_by_file):
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(
        spark, [row | {"line_id": n} for n, row in enumerate(rows)], ORDER_FILE_LINES
    )


def parse_value(text, data_type):
    if not text or isinstance(data_type, StringType):
        return text or None
    if isinstance(data_type, DateType):
        value = date.fromisoformat(text)
        is_valid = value.isoformat() == text
    elif not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        raise ValueError(text)
    elif isinstance(data_type, DecimalType):
        value = Decimal(text)
        int_digits = data_type.precision - data_type.scale
        is_valid = (
            abs(value) < 10**int_digits
            and len(text.partition(".")[2]) <= data_type.scale
        )
    else:
        value = int(text)
        is_valid = -(2**31) <= value < 2**31
    if not is_valid:
        raise ValueError(text)
    return value


def test_parses_valid_field_formats(spark):
    cases = [
        ("product_name", '"27"" Monitor, black"', '27" Monitor, black'),
        ("product_name", '27" Mon""itor', '27" Mon""itor'),
        ("product_name", ' "padded" ', ' "padded" '),
        ("product_name", '""""', '"'),
        ("product_name", '""', None),
        ("product_name", '"two\nlines\\"', "two\nlines\\"),
        ("product_name", '"' + 'x"",' * 50_000 + '"', 'x",' * 50_000),
        ("demand", '"007"', 7),
        ("demand", "-2147483648", -(2**31)),
        ("selling_price", "0" * 50 + "1.5", Decimal("1.50")),
        ("selling_price", "-999999999999.99", Decimal("-999999999999.99")),
        ("ship_date", "2024-02-29", date(2024, 2, 29)),
        ("ship_date", "1500-01-01", date(1500, 1, 1)),
        ("forecast_demand", "", None),
    ]
    lines = ["header", *[make_csv_line(**{name: text}) for name, text, _ in cases]]
    parsed = collect_sorted_rows(parse_lines(make_lines_df(spark, a=lines)), "line_id")[
        1:
    ]
    for row, (name, _, expected) in zip(parsed, cases, strict=True):
        assert (row["outcome"], row[name]) == ("accepted", expected)


def test_rejected_lines_include_reason(spark):
    bad_values = {
        "demand": ["1.0", "+1", " 1", "1e2", "2147483648", "-", "٣"],
        "forecast_demand": ["1\n", "1\r"],
        "selling_price": ["1.005", "1.", ".5", "NaN", "1000000000000", "9" * 60],
        "ship_date": [
            "2025-02-29",
            "2024-3-4",
            "2024-03-04 ",
            "04/03/2024",
            "0000-01-01",
        ],
    }
    cases = {
        make_csv_line(product_name='"unclosed'): "malformed quoting",
        make_csv_line(product_name='"closed" early'): "malformed quoting",
        make_csv_line(order_id='"'): "malformed quoting",
        make_csv_line() + ',"extra': "malformed quoting",
        make_csv_line(product_name="one,two"): "not 28 fields",
        make_csv_line() + ",": "not 28 fields",
        " ": "not 28 fields",
        make_csv_line(order_id='""'): "missing order_id",
        make_csv_line(order_date=""): "missing order_date",
        **{
            make_csv_line(**{name: t}): f"invalid {name}"
            for name in bad_values
            for t in bad_values[name]
        },
    }
    parsed = collect_sorted_rows(
        parse_lines(make_lines_df(spark, a=["header", *cases])), "line_id"
    )[1:]
    assert {row["line_text"]: row["reason"] for row in parsed} == cases


def test_ingestion_reconciles_line_counts_and_keeps_latest_valid_record(spark, out):
    lines = make_lines_df(
        spark,
        first=[
            make_csv_line(),
            make_csv_line(order_id="A", demand=1),
            make_csv_line(order_id="B", demand=2),
            "",
            None,
        ],
        second=[
            "header",
            make_csv_line(order_id="A", demand=3),
            make_csv_line(order_id="B", demand="x"),
        ],
    )
    outputs = ingest_files(lines, out)
    assert dict(outputs["file_orders"].select("order_id", "demand").collect()) == {
        "A": 3,
        "B": 2,
    }
    rejected = (
        outputs["rejected_lines"].select("file_name", "line_no", "reason").collect()
    )
    assert rejected == [("second", 3, "invalid demand")]
    assert sorted(outputs["file_report"].collect()) == [
        ("first", 5, 3, 0, 1, 1),
        ("second", 3, 1, 1, 0, 1),
    ]
