"""Test that releases are published atomically and that manifest verification detects later file changes."""

import hashlib
import json
import shutil
from pathlib import Path

import pytest

from tests.support import read_csv_folder, run_sql, stop_on_purpose, write_tables
from wardbook.cli import main
from wardbook.definitions import load_definition
from wardbook.plans import bundle
from wardbook.plans.bundle import publish_release, verify_release
from wardbook.plans.options import InclusiveRange


@pytest.fixture(scope="module")
def release(spark, awkward, tmp_path_factory):
    return Path(
        publish_release(
            spark,
            awkward,
            str(tmp_path_factory.mktemp("our releases")),
            InclusiveRange(2017, 2020),
        )
    )


def test_release_files_match_job_outputs_and_manifest(release, awkward):
    def get_expected_records(job_name):
        return sorted(row[2] for row in run_sql(load_definition(job_name), awkward)[1])

    header, abstract_rows = read_csv_folder(release / "abstract")
    assert sorted(map("|".join, abstract_rows)) == get_expected_records(
        "discharge_abstract_csv"
    )
    assert sorted(
        map("|".join, read_csv_folder(release / "submission")[1])
    ) == get_expected_records("inpatient_submission_csv")
    lines = [
        line
        for path in release.glob("fixed_width/*.txt")
        for line in path.read_text().split("\n")[:-1]
    ]
    assert sorted(lines) == get_expected_records("inpatient_submission_fixed_width")
    for year in ("2017", "2020"):
        partition_header, partition_rows = read_csv_folder(
            release / f"abstract_by_year/year={year}"
        )
        assert partition_header == header and bool(partition_rows) == (year == "2020")
        assert sorted(partition_rows) == sorted(
            row for row in abstract_rows if row[header.index("dsch_yr")] == year
        )
    for name, entry in json.loads((release / "manifest.json").read_text())[
        "files"
    ].items():
        content = (release / name).read_bytes()
        assert entry == {
            "bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
        }


def test_verify_reports_missing_extra_truncated_and_modified_files(
    spark, release, tmp_path, capsys
):
    release_copy = Path(shutil.copytree(release, tmp_path / "copy"))
    manifest = json.loads((release_copy / "manifest.json").read_text())
    missing, truncated, modified = (
        next(
            name
            for name, entry in manifest["files"].items()
            if name.startswith(prefix) and entry["bytes"]
        )
        for prefix in ("abstract/", "submission/", "fixed_width/")
    )
    (release_copy / missing).unlink()
    (release_copy / truncated).write_bytes((release_copy / truncated).read_bytes()[:-1])
    (release_copy / modified).write_bytes(
        (release_copy / modified).read_bytes().replace(b"1", b"2", 1)
    )
    (release_copy / "abstract_by_year/year=2018/_notes").touch()
    manifest["parts"]["abstract_2020"]["totals"]["charge_total"] += 1
    (release_copy / ".manifest.json.crc").unlink(missing_ok=True)
    (release_copy / "manifest.json").write_text(json.dumps(manifest))
    with pytest.raises(SystemExit):
        main(["verify-release", str(release_copy)])
    assert capsys.readouterr().out.splitlines() == [
        f"{release_copy} is damaged",
        f"missing: {missing}",
        "extra: abstract_by_year/year=2018/_notes",
        "other totals: abstract_by_year/year=2020",
        f"altered: {modified}",
        f"cut: {truncated}",
    ]


def test_failed_publish_leaves_previous_release_current_and_intact(
    spark, release, tmp_path, monkeypatch
):
    monkeypatch.setattr(bundle, "complete_edition", stop_on_purpose)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        publish_release(
            spark,
            write_tables(tmp_path),
            str(release.parent),
            InclusiveRange(2020, 2020),
        )
    verification = verify_release(spark, str(release.parent))
    assert len(list(release.parent.iterdir())) == 2
    assert (verification.folder, verification.faults) == (str(release), {})
