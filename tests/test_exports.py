"""Tests for ragged, corrupt and growing export files. The corruption in these files is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import collect_sorted_rows, stop_on_purpose
from wardbook.cli import main
from wardbook.sources import files
from wardbook.sources.extracts import open_extracts
from wardbook.sources.growing import AppendedLinesStreamReader
from wardbook.sources.scratch import materialize
from wardbook.streaming.following import catch_up, read_tailed_records

COVERAGES = {"coverages": ("coverages.csv", {"coverage_id": 0, "plan_type": 1})}


def append_bytes(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(content)


def read_coverages(spark, folder):
    return collect_sorted_rows(
        open_extracts(spark, folder).coverages.select(
            "line_no", "coverage_id", "plan_type"
        )
    )


def get_compression_codecs(folder):
    return {path.suffixes[-2] for path in folder.rglob("part-*")}


def test_recovery_loads_valid_records_after_unclosed_quote(spark, tmp_path, capsys):
    append_bytes(
        tmp_path / "payers.csv", b'A,B,C\n1,"to\nrn\n2,Oak,PRIVATE\n3,"torn\n4,"torn\n'
    )
    append_bytes(tmp_path / "payers.csv", b'5,"E\nlm",\n6,"torn\n7,Ash,\n8,Fir\n')
    output = str(tmp_path / "out")
    main(
        [
            "salvage-export",
            "--input",
            str(tmp_path),
            "--output",
            output,
            "--export",
            "plain",
            "--recover",
        ]
    )
    assert "loaded 4 records and quarantined 4" in capsys.readouterr().out
    payers_df = open_extracts(spark, output).payers.select("payer_id", "payer_name")
    assert collect_sorted_rows(payers_df) == [
        ("2", "Oak"),
        ("5", "E\nlm"),
        ("7", "Ash"),
        ("8", "Fir"),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine.parquet").select(
        "record_no", "first_line", "outcome", "text"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (1, 2, "cut", '1,"to\nrn'),
        (3, 5, "cut", '3,"torn'),
        (4, 6, "cut", '4,"torn'),
        (6, 9, "cut", '6,"torn'),
    ]


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7, 100])
def test_reads_lines_exactly_once_across_append_and_partition_boundaries(
    tmp_path, piece_bytes
):
    content = "﻿head\r\n\n\né😀\nlonger line\n".encode()
    for split_pos in range(len(content) + 1):
        path, lines = tmp_path / f"{split_pos}.csv", []
        reader = AppendedLinesStreamReader({"file": f"file:{path}"}, {}, piece_bytes)
        offset = reader.initialOffset()
        for chunk in (content[:split_pos], content[split_pos:], b"unfinished"):
            append_bytes(path, chunk)
            for partition in reader.partitions(offset, offset := reader.latestOffset()):
                lines += [
                    line.decode()
                    for batch in reader.read(partition)
                    for line in batch["line"].to_pylist()
                ]
        assert lines == ["head\r", "", "", "é😀", "longer line"] and offset == {
            "file": len(content)
        }


@pytest.mark.parametrize(
    "batch_bytes, ends",
    [(1, [3, 6, 18, 20]), (3, [3, 6, 18, 20]), (4, [6, 18, 20]), (21, [20])],
)
def test_backlog_is_batched_on_line_boundaries(tmp_path, batch_bytes, ends):
    append_bytes(tmp_path / "a.csv", b"ab\ncd\nlonger line\ne\nunfinished")
    reader = AppendedLinesStreamReader(
        {"file": f"file:{tmp_path}/a.csv"}, {}, 100, batch_bytes
    )
    assert [reader.latestOffset()["file"] for _ in range(len(ends) + 1)] == [
        *ends,
        ends[-1],
    ]


def test_stream_resumes_with_smaller_batches_and_quarantines_truncated_records(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "coverages.csv"
    output = str(tmp_path / "out")
    append_bytes(path, b'ID,TYPE\na,"torn\nb,HMO\nc,"torn\n')
    with monkeypatch.context() as patch:
        patch.setattr("wardbook.streaming.following.find_records", stop_on_purpose)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            catch_up(spark, str(tmp_path), output, COVERAGES)
    append_bytes(path, b'd,PPO\ne,"E\nPO"\nf,"waiting\n')
    catch_up(spark, str(tmp_path), output, COVERAGES, batch_bytes=8, recover=True)
    assert read_coverages(spark, output) == [
        (2, "b", "HMO"),
        (4, "d", "PPO"),
        (5, "e", "E\nPO"),
    ]
    assert files.list_children(spark, f"{output}/coverages.parquet") == [
        "batch=0",
        "batch=1",
        "batch=2",
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine.parquet").select(
        "record_no", "first_line", "text"
    )
    assert collect_sorted_rows(quarantine_df) == [(1, 2, 'a,"torn'), (3, 4, 'c,"torn')]


def test_ingests_appended_rows_exactly_once_without_rereading_bytes(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "coverages.csv"
    output = str(tmp_path / "out")

    def append_and_ingest(chunk):
        append_bytes(path, chunk)
        catch_up(spark, str(tmp_path), output, COVERAGES, piece_bytes=8)

    append_and_ingest(b'ID,TYPE\r\na,HMO\r\nb,"one\r\n\r\ntwo \xc3')
    assert read_coverages(spark, output) == [(1, "a", "HMO")]

    # Overwrite the consumed bytes so that rereading them would produce different rows.
    consumed_bytes = path.read_bytes().rindex(b"\n") + 1
    path.write_bytes(b"?" * consumed_bytes + path.read_bytes()[consumed_bytes:])
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", stop_on_purpose)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            append_and_ingest(b'\xa9\nthree"\r\nc,PPO,surplus\r\nd\r\ne,"POS\n')
    append_and_ingest(b'"\nf,EP')
    expected = [
        (1, "a", "HMO"),
        (2, "b", "one\r\n\r\ntwo é\nthree"),
        (4, "d", None),
        (5, "e", "POS\n"),
    ]
    assert read_coverages(spark, output) == expected
    quarantine_df = spark.read.parquet(f"{output}/quarantine.parquet").select(
        "record_no", "first_line", "text"
    )
    assert collect_sorted_rows(quarantine_df) == [(3, 7, "c,PPO,surplus")]


def test_stream_rejects_truncated_file_until_restored(spark, tmp_path):
    path = tmp_path / "payers.csv"
    content = b"A,B,C\n1,Aid,GOVERNMENT\n2,Oak,PRIVATE\n"
    command = [
        "follow-export",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        "--export",
        "plain",
    ]
    path.write_bytes(content)
    main(command)
    path.write_bytes(content[:23])
    with pytest.raises(StreamingQueryException, match="has become shorter"):
        main(command)
    path.write_bytes(content + b"3,Elm,PRIVATE\n")
    main(command)
    stored_df = read_tailed_records(spark, str(tmp_path / "out")).select("record")
    assert collect_sorted_rows(stored_df) == [
        ("1|Aid|GOVERNMENT||",),
        ("2|Oak|PRIVATE||",),
        ("3|Elm|PRIVATE||",),
    ]


def test_stream_rejects_missing_columns_and_tables_it_does_not_own(spark, tmp_path):
    append_bytes(tmp_path / "payers.csv", b"A,B\n1,Aid\n")
    with pytest.raises(StreamingQueryException, match="too few for payers"):
        catch_up(spark, str(tmp_path), str(tmp_path / "out"))
    append_bytes(tmp_path / "theirs/payers.parquet/part", b"")
    with pytest.raises(FileExistsError, match="doesn't belong to this stream"):
        catch_up(spark, str(tmp_path), str(tmp_path / "theirs"))


def test_stream_output_uses_zstd_compression(spark, tmp_path):
    append_bytes(tmp_path / "coverages.csv", b"ID,TYPE\na,HMO\n")
    catch_up(spark, str(tmp_path), str(tmp_path / "out"), COVERAGES)
    assert read_coverages(spark, tmp_path / "out") == [
        (1, "a", "HMO")
    ] and get_compression_codecs(tmp_path / "out") == {".zstd"}
