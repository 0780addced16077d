"""CSV export parsing against a line-by-line Python parser of the same rules."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from helpers import assert_same_rows

from fraudlens.plans import ingest
from fraudlens.schema import FEATURES
from fraudlens.sources import classify_lines, file_summary, parsed_rows, quarantine

WHOLE = re.compile(r"^-?[0-9]+$")
DECIMAL = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
NAMES = ["id", *FEATURES, "Class"]


def split_outside_quotes(body: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in body:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(x: str) -> str:
    return x[1:-1] if len(x) >= 2 and x.startswith('"') and x.endswith('"') else x


def parse_file(lines: list[tuple[int, str]]):
    """Reference parse of one file: (rows, rejects, skipped)."""
    by_no = dict(lines)
    header = [h.strip() for h in by_no[1].removesuffix("\r").split(",")] if 1 in by_no else None
    rows, rejects, skipped = [], [], 0
    for no, line in sorted(lines):
        body = line.removesuffix("\r")
        if no == 1:
            skipped += 1
            continue
        if not body.strip():
            skipped += 1
            continue
        trimmed = [f.strip() for f in split_outside_quotes(body)]
        if header is not None and trimmed == header:
            skipped += 1
            continue
        fields = [unquote(f) for f in trimmed]
        if header is None or len(fields) != len(header):
            rejects.append((no, line, "field_count"))
            continue
        v = {n: (fields[header.index(n)] if n in header else None) for n in NAMES}
        ok = v["id"] is not None and WHOLE.match(v["id"]) and -(2**63) <= int(v["id"]) < 2**63
        c = v["Class"]
        ok = ok and (c is None or c == "" or (WHOLE.match(c) and -(2**31) <= int(c) < 2**31))
        ok = ok and all(v[f] is None or v[f] in ("", "NaN") or DECIMAL.match(v[f]) for f in FEATURES)
        if not ok:
            rejects.append((no, line, "bad_value"))
            continue

        def num(x):
            return None if x in (None, "") else float(x)

        rows.append((no, int(v["id"]), *[num(v[f]) for f in FEATURES], None if c in (None, "") else int(c)))
    return rows, rejects, skipped, (len(header) if header is not None else None)


def reference(records):
    files = {}
    for name, no, line in records:
        files.setdefault(name, []).append((no, line))
    rows, rejects, summary = [], [], []
    for name, lines in files.items():
        r, q, skipped, width = parse_file(lines)
        rows += [(name, *x) for x in r]
        rejects += [(name, *x) for x in q]
        summary.append((name, len(lines), len(r), len(q), skipped, width))
    return rows, rejects, summary


def records_of(folder: str):
    t = pq.read_table(Path(folder) / "txn_csv_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


def check(spark, records):
    lines = spark.createDataFrame(records, "file_name string, line_no bigint, line string")
    classified = classify_lines(lines)
    rows, rejects, summary = reference(records)
    assert_same_rows(parsed_rows(classified), rows)
    assert_same_rows(quarantine(classified), rejects)
    assert_same_rows(file_summary(classified), summary)


def test_csv_jobs_match_line_parser(spark, data_dir):
    records = records_of(data_dir)
    rows, rejects, summary = reference(records)
    assert_same_rows(ingest.csv_scan(spark, data_dir), rows)
    assert_same_rows(ingest.csv_quarantine(spark, data_dir), rejects)
    assert_same_rows(ingest.csv_file_summary(spark, data_dir), summary)


def test_every_line_is_accounted_for(spark, data_dir):
    summary = ingest.csv_file_summary(spark, data_dir).collect()
    lines = Counter(r[0] for r in records_of(data_dir))
    for row in summary:
        assert row["lines"] == lines[row["file_name"]]
        assert row["parsed"] + row["rejected"] + row["skipped"] == row["lines"]


def _line(values: dict, order=NAMES) -> str:
    return ",".join(values.get(n, "0.5") for n in order)


def test_odd_lines(spark):
    # Made-up export lines covering each rule of the format.
    reordered = ["id", "Amount", "Class", *[f"V{i}" for i in range(1, 29)]]
    header = ",".join(NAMES)
    records = [
        ("a.csv", 1, header + "\r"),
        ("a.csv", 2, _line({"id": "1", "Amount": "12.50", "Class": "0"}) + "\r"),
        ("a.csv", 3, "   "),
        ("a.csv", 4, " " + header.replace(",", " , ") + " \r"),
        ("a.csv", 5, _line({"id": "2", "Amount": '"1,234.5"', "Class": "1"})),
        ("a.csv", 6, _line({"id": "3", "V1": "NaN", "Amount": ' "7" ', "Class": ""})),
        ("a.csv", 16, _line({"id": "12", "Amount": '" 7 "', "Class": "0"})),
        ("a.csv", 7, _line({"id": "4", "V2": "−1.5", "Class": "0"})),
        ("a.csv", 8, _line({"id": "5", "V3": "n/a", "Class": "0"})),
        ("a.csv", 9, _line({"id": "6", "V4": "1.2.3", "Class": "0"})),
        ("a.csv", 10, _line({"id": "7.0", "Class": "0"})),
        ("a.csv", 11, _line({"id": "8", "Class": "2"})),
        ("a.csv", 12, _line({"id": "9", "Class": "0"}) + ",extra"),
        ("a.csv", 13, ",".join(["10"] * 30)),
        ("a.csv", 14, _line({"id": "11", "V5": "", "V6": "-.5", "V7": "3.", "Class": "1"})),
        ("a.csv", 15, _line({"id": "11", "V5": "", "V6": "-.5", "V7": "3.", "Class": "1"})),
        ("b.csv", 1, ",".join(reordered)),
        ("b.csv", 2, _line({"id": "20", "Amount": "99.0", "Class": "1", "V28": "-4"}, reordered)),
        ("b.csv", 3, ""),
        ("b.csv", 4, _line({"id": "21", "Class": "0"}, reordered) + ',"' + "x," * 2000 + '"'),
    ]
    check(spark, records)
    parsed = {r["id"]: r for r in parsed_rows(classify_lines(spark.createDataFrame(
        records, "file_name string, line_no bigint, line string"))).collect()}
    assert parsed[20]["Amount"] == 99.0 and parsed[20]["V28"] == -4.0 and parsed[20]["Class"] == 1
    assert parsed[3]["V1"] != parsed[3]["V1"]
    assert parsed[3]["Amount"] == 7.0 and parsed[3]["Class"] is None
    assert 2 not in parsed
    assert 4 not in parsed and 5 not in parsed and 12 not in parsed and 8 in parsed
