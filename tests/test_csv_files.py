"""Test the CSV reader. All input files, including the corrupt ones, are synthetic."""

import csv
import gzip
import random
import re

import pytest

from stallbook.functions.csv_text import NULL_TOKENS
from stallbook.session import session_settings
from stallbook.sources.csv_files import (
    CsvFiles,
    select_valid_rows,
    select_rejected_records,
)
from stallbook.sources.text_files import TextFormat
from stallbook.storage.scratch import checkpoint
from tests.support.compare import LARGE_DATA_SETTINGS, to_multiset, get_executed_plan


def read(spark, folder, columns, required=(), text_format=TextFormat()):
    files = CsvFiles(text_format.read_lines(spark.read, str(folder)), text_format)
    records_df = checkpoint(files.parse(columns, required))
    rejected_df = select_rejected_records(records_df).select(
        "line_number", "reason", "record_text"
    )
    return to_multiset(select_valid_rows(records_df)), to_multiset(rejected_df)


def override_split_size(spark, size_bytes):
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(size_bytes)}
    )


@pytest.mark.parametrize(
    "ending, quoting", [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)]
)
def test_random_text_round_trips_across_input_splits(spark, tmp_path, ending, quoting):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ",", '"', '"', "\n", "\n", "\r\n", "\\"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "abc"]
        for _ in range(300)
    ]
    rows.insert(150, ["longer than a split", "looks,like,data\n" * 60, "\n"])
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending, quoting=quoting).writerows(
            [list("abc"), *rows]
        )

    with override_split_size(spark, 97), session_settings(spark, LARGE_DATA_SETTINGS):
        valid, rejected = read(spark, tmp_path, list("abc"))
    assert valid == to_multiset([value or None for value in row] for row in rows)
    assert not rejected


def test_ambiguous_quotes_are_paired_from_start_of_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a\n" + '"\n"\n' * 25)
    with override_split_size(spark, 7):
        assert read(spark, tmp_path, ["a"]) == ({("\n",): 25}, {})


def test_malformed_quoting_rejects_only_affected_line(spark, tmp_path):
    text = 'a,b\n1,"open\n2,x\n3,"two\nlines"\n4,5" nail\n5,"x"y\n6,"end'
    (tmp_path / "one.csv").write_text(text)
    with override_split_size(spark, 10):
        valid, rejected = read(spark, tmp_path, ["a", "b"])
    assert valid == to_multiset([("2", "x"), ("3", "two\nlines")])
    malformed = {2: '1,"open', 6: '4,5" nail', 7: '5,"x"y', 8: '6,"end'}
    assert rejected == to_multiset(
        (line, "broken_quoting", text) for line, text in malformed.items()
    )


def parse_sequentially(text, num_columns):
    """Parse CSV sequentially as a reference, skipping one line whenever no record matches."""
    field_pattern = r'"(?:[^"]|"")*"|[^,"\r\n]*'
    record_pattern = re.compile(rf"((?:{field_pattern})(?:,(?:{field_pattern}))*)\r?\n")
    rows, reasons, position = [], [], 0
    while position < len(text):
        match = record_pattern.match(text, position)
        position = match.end() if match else text.index("\n", position) + 1
        if not match:
            reasons.append("broken_quoting")
        elif match[1].strip(" "):
            values = [value or None for value in next(csv.reader([match[1]]))]
            if len(values) > num_columns:
                reasons.append("surplus_fields")
            else:
                rows.append(values + [None] * (num_columns - len(values)))
    return to_multiset(rows), sorted(reasons)


@pytest.mark.parametrize("seed", range(2))
def test_split_read_matches_sequential_parser_on_random_input(spark, tmp_path, seed):
    tokens = ["a", " ", ",", ",", '"', '"', ',"', '",', "\n", "\n", "\n", "\r\n", "\r"]
    random_text = "".join(random.Random(seed).choices(tokens, k=12_000)) + "\n"
    (tmp_path / "one.csv").write_bytes(f"a,b,c\n{random_text}".encode())
    with override_split_size(spark, 211):
        valid, rejected = read(spark, tmp_path, list("abc"))
    assert (valid, sorted(reason for _, reason, _ in rejected)) == parse_sequentially(
        random_text, 3
    )


def test_record_spanning_over_a_million_lines_parses_as_one_row(spark, tmp_path):
    long_value = "open\n" + "x\n" * 1_000_001 + "close"
    (tmp_path / "one.csv").write_text(f'a\n"{long_value}"\nafter\n')
    with override_split_size(spark, 300_000):
        assert read(spark, tmp_path, ["a"]) == (
            to_multiset([(long_value,), ("after",)]),
            {},
        )


def test_quote_in_header_does_not_start_multiline_record(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,"b\n1,2\n"\n"\n')
    with override_split_size(spark, 3):
        assert read(spark, tmp_path, ["a", '"b']) == (
            to_multiset([("1", "2"), ("\n", None)]),
            {},
        )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "marked.csv").write_text(
        "﻿a,b\n1,2\n\n  \n3\n4,5,6\na,b\n", encoding="utf-8"
    )
    (tmp_path / "reordered.csv.gz").write_bytes(gzip.compress(b"c,b,a\n7,8,9"))
    (tmp_path / "lacking.csv").write_text("A,b\n1,2\n")
    (tmp_path / "headless.csv").write_text("\n1,2\n")
    (tmp_path / "latin.csv").write_bytes("a,b\né,1\n".encode("latin-1"))
    (tmp_path / "empty.csv").write_text("")
    valid, rejected = read(spark, tmp_path, ["a", "b", "c"], required=["a"])
    assert valid == to_multiset(
        [("1", "2", None), ("3", None, None), ("a", "b", None), ("9", "8", "7")]
    )
    assert rejected == to_multiset(
        [
            (6, "surplus_fields", "4,5,6"),
            (2, "missing_columns", "1,2"),
            (2, "no_header", "1,2"),
            (2, "bad_encoding", "�,1"),
        ]
    )


def test_only_exact_null_tokens_parse_as_null(spark, tmp_path):
    values = ["None", "na", " NA", "<NA>", "0"]
    records = "".join(f'{text},"{text}"\n' for text in (*NULL_TOKENS, *values))
    (tmp_path / "one.csv").write_text("a,b\n" + records)
    expected = [(None, None)] * len(NULL_TOKENS) + [(value, value) for value in values]
    assert read(spark, tmp_path, ["a", "b"]) == (to_multiset(expected), {})


def test_splits_lines_only_on_configured_line_ending(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'a,b\r\n1,"x\ny\r\nz"\r\n2,bare\nbreak\r\n')
    valid, rejected = read(
        spark, tmp_path, ["a", "b"], text_format=TextFormat(line_ending="\r\n")
    )
    assert valid == to_multiset([("1", "x\ny\r\nz")])
    assert rejected == to_multiset([(4, "broken_quoting", "2,bare\nbreak")])


def test_header_has_no_column_limit(spark, tmp_path):
    columns = [f"c{index}" for index in range(10_050)]
    (tmp_path / "one.csv").write_text(f"{','.join(columns)}\n{',' * 10_049}last\n")
    files = CsvFiles(TextFormat().read_lines(spark.read, str(tmp_path)), TextFormat())
    assert files.column_names() == columns
    assert read(spark, tmp_path, columns[-2:]) == ({(None, "last"): 1}, {})


def test_single_line_records_are_neither_cached_nor_shuffled(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,b\n1,"x, y"\n')
    files = CsvFiles(TextFormat().read_lines(spark.read, str(tmp_path)), TextFormat())
    assert not re.search(
        "InMemory|hashpartitioning", get_executed_plan(files.parse(["a", "b"]))
    )
