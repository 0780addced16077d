"""Sources and sinks: Parquet staging, CSV exports, CSV reports, saved matrices."""

from fraudlens.sources.csv_files import read_csv
from fraudlens.sources.csv_lines import (
    classify_lines,
    file_summary,
    number_lines,
    parse_csv_lines,
    parsed_rows,
    quarantine,
    read_text_lines,
)
from fraudlens.sources.matrix import matrix_from_table, read_matrix
from fraudlens.sources.parquet import read_parquet, write_parquet
from fraudlens.sources.report import read_report, write_report

__all__ = [
    "read_csv",
    "classify_lines",
    "file_summary",
    "number_lines",
    "parse_csv_lines",
    "parsed_rows",
    "quarantine",
    "read_text_lines",
    "matrix_from_table",
    "read_matrix",
    "read_parquet",
    "write_parquet",
    "read_report",
    "write_report",
]
