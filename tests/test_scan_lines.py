"""Numbered lines of text folders, with names that need encoding and long files."""

from __future__ import annotations

from polarity.sources.lines import scan_lines


def test_names_and_long_files(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x+y%.csv").write_bytes(b"one\r\n\nthree")
    (tmp_path / "long.csv").write_text("".join(f"line {k}\n" for k in range(1, 25_001)))
    found = scan_lines(spark, str(tmp_path)).collect()
    short = sorted((r["line_no"], r["value"]) for r in found if r["file_name"] == "a b/x+y%.csv")
    assert short == [(1, "one"), (2, ""), (3, "three")]
    numbered = [r for r in found if r["file_name"] == "long.csv"]
    assert len(numbered) == 25_000 and all(r["value"] == f"line {r['line_no']}" for r in numbered)
