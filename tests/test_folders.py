"""Reading labeled documents from a real folder."""

from __future__ import annotations

import time

import pytest

from polarity.sources.folders import read_folder_files, scan_labeled_folders


def _write(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return f"file:{folder}"


def test_only_files_directly_below_the_class_folders(spark, tmp_path):
    root = _write(tmp_path, {"pos/a b.txt": b"good", "neg/c.txt": b"bad", "neg/deeper/d.txt": b"no", "neg/deeper/still/e.txt": b"",
                             "other/e.txt": b"no", "top.txt": b"no"})
    files = read_folder_files(spark, root)
    assert not files.where("path LIKE '%other%'").count()
    got = {r["path"].removeprefix(root): (r["label"], r["length"], bytes(r["content"]))
           for r in scan_labeled_folders(files, root).collect()}
    assert got == {"/pos/a b.txt": (1.0, 4, b"good"), "/neg/c.txt": (0.0, 3, b"bad")}


@pytest.mark.parametrize("others", [{}, {"pos/full.txt": b"x"}])
def test_empty_files_are_documents(spark, tmp_path, others):
    root = _write(tmp_path, {"pos/none +%41é.txt": b"", "neg/none.txt": b"", "neg/old/none.txt": b"", **others})
    got = {r["path"].removeprefix(root): (r["label"], r["length"], bytes(r["content"]))
           for r in scan_labeled_folders(read_folder_files(spark, root), root).collect()}
    assert got == {"/pos/none +%41é.txt": (1.0, 0, b""), "/neg/none.txt": (0.0, 0, b""), **{f"/{k}": (1.0, 1, v) for k, v in others.items()}}


def test_many_files_are_listed_without_opening_each(spark, tmp_path):
    root = _write(tmp_path, {f"{'pos' if i % 2 else 'neg'}/{i}.txt": b"x" * (i % 3) for i in range(3000)})
    start = time.monotonic()
    assert read_folder_files(spark, root).where("length = 0").count() == 1000
    assert time.monotonic() - start < 45
