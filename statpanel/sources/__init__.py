"""Read the landed tables, saved API responses, report exports and the statistics service."""

from statpanel.sources.payloads import scan_header_json
from statpanel.sources.report_scans import (
    scan_compound_report,
    scan_period_files,
    scan_report_csv,
    scan_report_table,
)
from statpanel.sources.stat_api import scan_stat_api
from statpanel.sources.tables import read_table

__all__ = [
    "read_table",
    "scan_compound_report",
    "scan_header_json",
    "scan_period_files",
    "scan_report_csv",
    "scan_report_table",
    "scan_stat_api",
]
