"""Read a folder of CSV exports directly as order lines, for jobs that bypass the load step."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import clean_with_dashboard_rules
from orderlens.sources.binding import (
    bind_by_map,
    bind_by_name,
    broken_files,
    skipped_files,
)
from orderlens.sources.exports import read_exports

log = logging.getLogger(__name__)


def scan_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and the sixteen columns as raw strings, logging and skipping malformed files."""
    exports = read_exports(spark, folder)
    _log_file_status("broken", broken_files(exports))
    return bind_by_name(exports)


def scan_by_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_by_name``, in the dashboard's CSV dialect: exact headers, sixteen fields, one record per line."""
    exports = read_exports(spark, folder, multiline=False)
    _log_file_status("skipped", skipped_files(exports))
    return bind_by_map(exports)


def read_with_dashboard_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines parsed and cleaned with the dashboard's rules."""
    return clean_with_dashboard_rules(
        scan_by_header_map(spark, folder).drop("file_name")
    )


def _log_file_status(status: str, files_df: DataFrame) -> None:
    """Log a warning per file, fetching one partition at a time to limit driver memory use."""
    for file in files_df.orderBy("file_name").toLocalIterator():
        log.warning("File %s is %s: %s.", file.file_name, status, file.reason)
