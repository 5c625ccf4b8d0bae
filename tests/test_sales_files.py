"""Test that uploaded sales get the same strict parsing from files and from a table of raw lines."""

import csv
import gzip
import random
import re
from collections import Counter
from datetime import date

import pytest

from shelfcast.sources import sales_files
from tests.odd_tables import HEADER, LINES
from tests.support import create_df

# Synthetic fragments, concatenated at random to produce fields that are hard to parse.
FRAGMENTS = [
    "",
    "7",
    "0",
    "-",
    "+",
    " ",
    ",",
    '"',
    ".",
    "é",
    "2018-04-02",
    "2018-13-01",
    "9" * 10,
]


def parse_fields_by_line(spark, lines):
    parsed = sales_files.parse_lines(
        create_df(spark, [(line,) for line in lines], "line string")
    )
    return {
        row.line: tuple(row[name] for name in sales_files.FIELD_SPECS)
        for row in parsed.collect()
    }


def reference_parse_line(line):
    def parse_int(field, bits):
        is_valid = re.fullmatch("[+-]?[0-9]+", field) and int(field) in range(
            -(2**bits), 2**bits
        )
        return int(field) if is_valid else None

    day, store, item, sales = (next(csv.reader([line])) + [""] * 4)[:4]
    parsed_date = date(2018, 4, 2) if day == "2018-04-02" else None
    return parsed_date, parse_int(store, 63), parse_int(item, 63), parse_int(sales, 31)


def test_malformed_fields_become_null_without_affecting_other_fields(spark):
    assert parse_fields_by_line(spark, LINES) == LINES


def test_random_lines_match_reference_csv_parser(spark):
    rng = random.Random(3)

    def generate_field():
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 3)))
        needs_quotes = "," in text or '"' in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = {
        ",".join(generate_field() for _ in range(rng.randint(2, 6)))
        for _ in range(5000)
    }
    assert parse_fields_by_line(spark, lines) == {
        line: reference_parse_line(line) for line in lines
    }


def test_lines_with_malformed_quotes_still_produce_one_row(spark):
    lines = ['2018-04-02,1,"2,3', '2018-04-02,1"2,3",4', '"']
    assert parse_fields_by_line(spark, lines).keys() == set(lines)


def test_read_sales_skips_only_headers_and_blank_lines(spark, tmp_path):
    (tmp_path / "unix.csv").write_text("\n".join([HEADER, "", *LINES, "  "]), "utf-8")
    (tmp_path / "windows.csv").write_bytes(
        "\r\n".join([HEADER, *LINES, ""]).encode("utf-8-sig")
    )
    (tmp_path / "zipped.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *LINES]).encode())
    )
    (tmp_path / "header_only.csv").write_text(HEADER)
    rows = sales_files.read_sales(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, rows)) == Counter(list(LINES.values()) * 3)


def test_both_readers_treat_first_line_as_header_even_if_blank(
    spark, tmp_path, configure
):
    (tmp_path / "blank_first.csv").write_text(
        "\n2018-04-02,1,1,5\n\t\n2018-04-02,1,1,6"
    )
    (tmp_path / "long.csv").write_text(
        "\n".join([HEADER] + ["2018-04-02,2,1,7"] * 1000)
    )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = sales_files.read_sales(spark, str(tmp_path)).collect()
    assert Counter(row.sales for row in rows) == {5: 1, None: 1, 6: 1, 7: 1000}
    data_lines = sales_files.drop_headers(
        sales_files.read_numbered_lines(spark, str(tmp_path))
    )
    parsed = sales_files.parse_lines(data_lines).select(*sales_files.FIELD_SPECS)
    assert Counter(parsed.collect()) == Counter(rows)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    (tmp_path / "long.csv").write_text(
        "\n".join(f"line {line_no}" for line_no in range(1, 3001))
    )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    numbered_lines = sales_files.read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(numbered_lines) == 3000
    assert all(row.line == f"line {row.line_no}" for row in numbered_lines)


def test_parquet_format_is_detected_from_directory_contents(spark, tmp_path):
    rows = [(date(2018, 4, 2), 1, 2, 3)]
    path = str(tmp_path / "sales")
    create_df(spark, rows).write.parquet(path)
    assert list(map(tuple, sales_files.read_sales(spark, path).collect())) == rows


def test_holidays_are_read_from_csv(spark, tmp_path):
    lines = [
        "holiday,ds,lower_window,upper_window",
        '"Fair, the ""big"" one",2018-04-02,-1,',
    ]
    (tmp_path / "holidays.csv").write_text("\n".join(lines))
    holidays = sales_files.read_holidays(spark, str(tmp_path / "holidays.csv"))
    assert holidays.collect() == [('Fair, the "big" one', date(2018, 4, 2), -1, None)]


def test_unknown_input_format_raises(spark):
    with pytest.raises(ValueError, match="unknown input format"):
        sales_files.read_sales(spark, "anywhere", "xml")
