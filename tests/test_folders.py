"""Test folder ingestion on disk: list all files, minimize reads and reload modified files."""

import os

from lessonledger.cli import main
from lessonledger.sources.folders import read_folders, with_content
from tests.support.frames import make_rate_response, rows
from tests.support.xlsx import HEADER, make_workbook


def write_file_with_mtime(root, path, content, mtime):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)
    os.utime(root / path, (mtime, mtime))


def make_lesson_workbook(student_id):
    return make_workbook([HEADER, [student_id, 45567, "regular", "Name"]])


def test_file_deleted_after_listing_is_read_as_empty(spark, tmp_path):
    for name in ("gone.csv", "수업 100%.csv"):
        write_file_with_mtime(tmp_path, name, b"x", 1)
    listing_df = read_folders(spark, str(tmp_path))
    (tmp_path / "gone.csv").unlink()
    contents_df = with_content(listing_df).select("path", "content")
    assert dict(rows(contents_df)) == {"gone.csv": b"", "수업 100%.csv": b"x"}


def test_report_fails_when_latest_rate_file_is_empty(
    spark, awkward_dir, tmp_path, caplog
):
    write_file_with_mtime(tmp_path, "rates/1.json", make_rate_response().encode(), 1)
    write_file_with_mtime(tmp_path, "rates/2.json", b"", 2)
    options = [
        "--data",
        awkward_dir,
        "--out",
        str(tmp_path),
        "--rate-files",
        f"{tmp_path}/rates",
    ]
    assert main(["report", *options]) == 1
    assert "bad_json" in caplog.text and not (tmp_path / "reports").exists()
