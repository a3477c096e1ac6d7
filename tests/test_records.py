"""CSV record parsing is independent of how files are split across tasks. Python's csv module is the reference."""

import csv
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_lines_with_split_size,
    collect_sorted_rows,
    settings,
)
from wardbook.sources import delimited
from wardbook.sources.delimited import read_csv
from wardbook.sources.records import field_count, find_records, read_lines
from wardbook.sources.schemas import SCHEMAS
from wardbook.streaming import feeds

GAZETTEER_SCHEMA = SCHEMAS["gazetteer"]
CODE_COLUMN_POSITIONS = {"source_code": 0, "icd_code": 1}
MULTILINE_VALUES = [
    "A\r\nB",
    "A\nB",
    "A\rB",
    "\n",
    "\r\n",
    "\r",
    "a\n\n \nb",
    '"\n"',
    'x",\n"y',
    "1,2,3\n4,5,6",
    "é\n😀",
]


def to_csv_bytes(rows, line_ending):
    def quote_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",\r\n')
            else value
        )

    return "".join(
        ",".join(map(quote_field, row)) + line_ending for row in rows
    ).encode()


def parse_expected_records(text):
    """Return (record number, first line number, field count) for each record parsed by csv.reader."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    records = []
    first_line = 1
    for fields in reader:
        if fields:
            records.append((len(records), first_line, len(fields)))
        first_line = reader.line_num + 1
    return records


def recover_expected_records(text, num_columns):
    """Return (first line number, unclosed-quote flag, text) for each record."""

    def has_unclosed_quote(lines):
        return list(csv.reader(io.StringIO("\n".join([*lines, "end"]), newline="\n")))[
            -1
        ] != ["end"]

    def is_anchor(line):
        unquoted = re.sub(r'(?<![^,])"([^"]|"")*"(?![^,])', "", line)
        is_complete_record = (
            '"' not in unquoted and unquoted.count(",") == num_columns - 1
        )
        return is_complete_record or line.replace('""', "").partition('"')[2][
            :1
        ] not in ("", ",")

    records = []
    for line_no, line in enumerate(text.split("\n")[:-1], start=1):
        if (
            records
            and has_unclosed_quote(records[-1][1])
            and not is_anchor(line.removesuffix("\r"))
        ):
            records[-1][1].append(line)
        elif line.strip():
            records.append((line_no, [line]))
    joined = (
        (first_line, has_unclosed_quote(lines), "\n".join(lines))
        for first_line, lines in records
    )
    return [
        (first_line, is_open, text if is_open else text.removesuffix("\r"))
        for first_line, is_open, text in joined
    ]


def test_read_csv_preserves_quoted_newlines_with_lf_and_crlf(spark, tmp_path):
    (tmp_path / "lf.csv").write_bytes(
        b'city,county,county_code\n1,"A\r\nB","C\nD"\n2,,"E\r"\n'
    )
    (tmp_path / "crlf.csv").write_bytes(
        b'city,county,county_code\r\n3,"A\r\nB","C\nD"\r\n4,,"E\r"\r\n5,x,y\r\n'
    )
    (tmp_path / "mixed.csv").write_bytes(
        b'\xef\xbb\xbfcity,county,county_code\r\n6,"A\r\nB",z\n\r\n7,"",\r\n8,x,"y"'
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), GAZETTEER_SCHEMA)) == [
        ("1", "A\r\nB", "C\nD"),
        ("2", None, "E\r"),
        ("3", "A\r\nB", "C\nD"),
        ("4", None, "E\r"),
        ("5", "x", "y"),
        ("6", "A\r\nB", "z"),
        ("7", None, None),
        ("8", "x", "y"),
    ]


def test_feed_preserves_quoted_newlines_with_lf_and_crlf(spark, tmp_path):
    rows = [
        [str(i), value, "x", " y ", last_field]
        for i, value in enumerate(MULTILINE_VALUES)
        for last_field in (value, "z")
    ]
    (tmp_path / "feed").mkdir()
    for name, line_ending in (("lf [1]", "\n"), ("crlf", "\r\n")):
        (tmp_path / "feed" / f"{name}.csv").write_bytes(
            to_csv_bytes([SCHEMAS["payers"].names, *rows], line_ending)
        )
    feeds.start_landing(
        spark, str(tmp_path / "feed"), "payers", str(tmp_path / "landing")
    ).awaitTermination()
    actual = []
    stream_df = feeds.read_landed(spark, str(tmp_path / "landing"), "payers")
    feeds.start(
        stream_df,
        lambda batch_df, _: actual.extend(collect_sorted_rows(batch_df)),
        str(tmp_path),
        interval=None,
    ).awaitTermination()
    assert_same_rows(actual, list(map(tuple, rows)) * 2)


def test_record_boundaries_match_python_csv_on_random_input(
    spark, tmp_path, either_plan
):
    # Fuzz input with frequent stray, doubled and unclosed quotes.
    rng, texts = random.Random(7), {}
    for i in range(4):
        tokens = rng.choices(
            ['"', ",", "a", "\n", "\r\n"], [1 + i % 4, 3, 4, 2, 1], k=400
        )
        texts[f"{i}.csv"] = "".join(tokens) + "\n"
        (tmp_path / f"{i}.csv").write_bytes(texts[f"{i}.csv"].encode())
    records_df = find_records(
        read_lines_with_split_size(150, spark, str(tmp_path))
    ).rows()
    closed_text = F.when(F.col("is_open"), F.concat("text", F.lit('"'))).otherwise(
        F.col("text")
    )
    actual = collect_sorted_rows(
        records_df.select(
            F.substring_index("file", "/", -1),
            "record_no",
            "first_line",
            field_count(closed_text),
        )
    )
    expected = [
        (name, *record)
        for name in sorted(texts)
        for record in parse_expected_records(texts[name])
    ]
    assert actual == expected
    numbered_rows = collect_sorted_rows(
        records_df.where("record_no > 0").select("file", "record_no", "line_no")
    )
    assert [row[2] for row in numbered_rows] == list(
        range(1, len(expected) - len(texts) + 1)
    )


def test_only_files_with_quoted_newlines_are_materialized_as_lines(
    spark, tmp_path, monkeypatch
):
    captured_lines = []

    def spy_find_records(lines_df):
        captured_lines.extend(collect_sorted_rows(lines_df.select("line")))
        return find_records(lines_df)

    (tmp_path / "plain 1.csv").write_bytes(b'city,county,county_code\r\n"a, b",c,d\r\n')
    (tmp_path / "broken +%2.csv").write_bytes(
        b'city,county,county_code\n"two\r\nlines",e,f\n'
    )
    monkeypatch.setattr(delimited, "find_records", spy_find_records)
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), GAZETTEER_SCHEMA)) == [
        ("a, b", "c", "d"),
        ("two\r\nlines", "e", "f"),
    ]
    assert captured_lines == [
        ('"two\r',),
        ("city,county,county_code",),
        ('lines",e,f',),
    ]


def test_stray_quote_is_literal_and_does_not_merge_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'city,county,county_code\n5" pipe,a,b\n6\'1",c,d\n"two\nlines",e,f\ng,h,i\n'
    )
    cities = collect_sorted_rows(
        read_csv(spark, str(tmp_path), GAZETTEER_SCHEMA).select("city")
    )
    assert cities == [('5" pipe',), ("6'1\"",), ("g",), ("two\nlines",)]


def test_records_exceeding_max_lines_are_split_into_parts(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'h\n"0\n1\n2\n3\n4"\nok\n"a\nb"\n"5\n6\n7\n8')
    records = find_records(read_lines(spark, str(tmp_path)), max_lines=3)
    assert collect_sorted_rows(
        records.rows().select(
            "record_no", "part", "first_line", "is_open", "is_cut", "text"
        )
    ) == [
        (0, 0, 1, False, False, "h"),
        (1, 0, 2, False, True, '"0\n1\n2'),
        (1, 1, 5, False, True, '3\n4"'),
        (2, 0, 7, False, False, "ok"),
        (3, 0, 8, False, False, '"a\nb"'),
        (4, 0, 10, True, True, '"5\n6\n7'),
        (4, 1, 13, True, True, "8"),
    ]
    assert collect_sorted_rows(records.counts().drop("file")) == [(5, 13, 4)]


@pytest.mark.parametrize(
    "last, complaint",
    [
        ("a,b", "fewer fields"),
        ("a,b,c,d", "more fields"),
        ('a,b,"c', "a quote that is never closed"),
    ],
)
def test_malformed_record_raises_with_file_and_line_number(
    spark, tmp_path, last, complaint
):
    (tmp_path / "a b.csv").write_text(
        f'city,county,county_code\n"two\nlines",b,c\n{last}\n'
    )
    with pytest.raises(Exception, match=f"line 4 of .*/a b.csv has {complaint}"):
        read_csv(spark, str(tmp_path), GAZETTEER_SCHEMA).select("city").collect()


def test_only_lines_of_fragmented_records_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'city,county,county_code\n"two\nlines",b,c\nd,e,f\n'
    )
    plan = get_physical_plan(read_csv(spark, str(tmp_path), GAZETTEER_SCHEMA)).split(
        "\n\n"
    )[0]
    assert plan.count(" Exchange") == 1 and "Python" not in plan
    assert (
        plan.index("Scan parquet")
        < plan.index("ObjectHashAggregate")
        < plan.index(" Exchange")
    )


def test_multiline_records_are_stored_as_single_rows_with_compact_offsets(
    spark, tmp_path
):
    rows = [[str(i), "one\r\ntwo\nthree"] for i in range(2_000)]
    (tmp_path / "a.csv").write_bytes(to_csv_bytes([["FROM", "TO"], *rows], "\r\n"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        records = find_records(read_lines(spark, str(tmp_path)))
        # The chunk's two candidate parses converge only after the first record, so its three lines are stored separately.
        assert (records.stretches.count(), records.lines.count()) == (
            1,
            1 + 3 + len(rows[1:]),
        )
        assert "SortMergeJoin" not in get_physical_plan(records.rows())
        assert collect_sorted_rows(records.rows().select("record_no", "first_line"))[
            -1
        ] == (2_000, 5_999)


@pytest.mark.parametrize("batch_lines", [1, 3])
def test_records_are_unchanged_when_chunks_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, batch_lines
):
    # Fuzz input with frequent stray, doubled and unclosed quotes.
    text = "".join(random.Random(3).choices(['"', ",", "a", "\n"], [1, 3, 3, 3], k=600))
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = collect_sorted_rows(
        find_records(read_lines(spark, str(tmp_path)), max_lines=4).rows()
    )
    monkeypatch.setattr("wardbook.sources.records.MAX_BROADCAST_STRETCHES", 1)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)
    }
    with settings(spark, small_batch_conf):
        records = find_records(read_lines(spark, str(tmp_path)), max_lines=4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Broadcast" not in get_physical_plan(records.rows())
            and collect_sorted_rows(records.rows()) == expected
        )


def test_counts_fields_without_splitting(spark):
    texts = ["", "a", ",", 'é,"x,y",5" pipe', '"a\n,b",😀,' + "-," * 90]
    counts_df = spark.range(len(texts)).select(
        "id", field_count(F.lit(texts)[F.col("id")])
    )
    assert collect_sorted_rows(counts_df) == list(
        enumerate([1, 1, 2, 3, 93])
    ) and "split(" not in get_physical_plan(counts_df)
