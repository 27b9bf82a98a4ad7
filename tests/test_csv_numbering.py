"""Record numbers of CSV extracts: whole-file numbering against the file contents."""

from __future__ import annotations

import csv
import io

from blotter.sources.csv import read_csv_records


def _write(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    path.write_text(buf.getvalue(), encoding="utf-8")


def test_numbers_follow_file_order_across_files_and_parts(spark, tmp_path):
    # Made-up extracts: many small files read by few tasks, one file name in two
    # part files, a quoted line break and a header-only file.
    root = tmp_path / "extracts"
    expected = {}
    for i in range(12):
        name = f"e{i:02d}.csv"
        rows = [[f"r{i}-{j}", f"v{j}"] for j in range(i + 1)]
        _write(root / f"file_name={name}" / "part-0.csv", [["ID", "Value"], *rows])
        expected[name] = rows
    split = [["s-0", "a"], ["s-1", "line one\nline two"], ["s-2", "b"]]
    _write(root / "file_name=split.csv" / "part-0.csv", [["ID", "Value"], *split[:2]])
    _write(root / "file_name=split.csv" / "part-1.csv", [["ID", "Value"], *split[2:]])
    expected["split.csv"] = split
    _write(root / "file_name=empty.csv" / "part-0.csv", [["ID", "Value"]])

    want = {name: {n: row for n, row in enumerate(rows, start=1)} for name, rows in expected.items()}
    # Once with one file per task, once with all files packed into few tasks.
    previous = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for open_cost in (previous, "1"):
            spark.conf.set("spark.sql.files.openCostInBytes", open_cost)
            df = read_csv_records(spark, str(root))
            got = {}
            for r in df.collect():
                got.setdefault(r.file_name, {})[r.record_no] = [r.id, r.value]
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", previous)
