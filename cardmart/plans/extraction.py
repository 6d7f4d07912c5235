"""Jobs that ingest statement files from a landing folder or the ``statement_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import extraction
from cardmart.schema import REJECTED_FILES
from cardmart.sources.landing import Landing, parse_folder
from cardmart.sources.publishing import publish
from cardmart.sources.tables import read_statement_files, read_statement_lines


def _parse_packed_files(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.parse_files(read_statement_files(spark, folder))


def _quarantine_and_extract_lines(
    parsed_df: DataFrame, target: str | None
) -> DataFrame:
    publish(
        parsed_df.sparkSession,
        {REJECTED_FILES: extraction.rejected_files(parsed_df)},
        target,
    )
    return extraction.statement_lines(parsed_df)


def scan_statements(
    spark: SparkSession,
    landing: Landing | str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse all statement files under a landing folder into raw lines, regardless of column order.

    Unreadable files are quarantined in the target, or fail the job if ``strict`` is set.
    """
    return _quarantine_and_extract_lines(parse_folder(spark, landing, strict), target)


def scan_packed_files(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Like ``scan_statements``, but read the files from the ``statement_files`` table."""
    parsed_df = extraction.loadable(_parse_packed_files(spark, folder), folder, strict)
    return _quarantine_and_extract_lines(parsed_df, target)


def validate_statement_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate landed files before a load and quarantine unreadable ones with the reason."""
    parsed_df = _parse_packed_files(spark, folder)
    publish(spark, {REJECTED_FILES: extraction.rejected_files(parsed_df)}, target)
    return extraction.file_verdicts(parsed_df)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count of each readable statement file, along with the run totals."""
    return extraction.ingest_counts(_parse_packed_files(spark, folder))


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source file and position of every record in the landed files."""
    return extraction.tag_source(_parse_packed_files(spark, folder))


def combine_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Union the staged lines with the records of the landed files by column name."""
    landed_df = extraction.statement_lines(_parse_packed_files(spark, folder))
    return extraction.combine_statements(read_statement_lines(spark, folder), landed_df)
