"""Sources and sinks: Parquet crash tables, CSV deliveries and CSV report files."""

from roadlens.sources.csv import CsvScan, read_report_csv, scan_csv, write_single_csv
from roadlens.sources.tables import CrashTables, conform, read_table, table_path

__all__ = ["CsvScan", "CrashTables", "conform", "read_report_csv", "read_table", "scan_csv",
           "table_path", "write_single_csv"]
