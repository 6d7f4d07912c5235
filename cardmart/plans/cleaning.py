"""Jobs that clean ``statement_lines`` or preview the result of a single cleaning rule."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import audit, cleaning
from cardmart.schema import AMOUNT_TYPES, DATE, LINE_KEY
from cardmart.sources.publishing import publish
from cardmart.sources.tables import read_statement_lines

DIRTY_VALUES = "valores_rejeitados"


def _preview_cleaning_step(
    spark: SparkSession,
    folder: str,
    step: Callable[[DataFrame], DataFrame],
    *columns: str
) -> DataFrame:
    return step(read_statement_lines(spark, folder)).select(*LINE_KEY, *columns)


def clean_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's dates, amounts, names and installment numbers into typed columns."""
    return cleaning.clean_statements(read_statement_lines(spark, folder)).select(
        *cleaning.CLEAN_COLUMNS
    )


def quarantine_dirty_values(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine values that cleaning coerces to null or zero, so they can be fixed at the source."""
    rejected_df = cleaning.dirty_values(read_statement_lines(spark, folder))
    return publish(spark, {DIRTY_VALUES: rejected_df}, target).read(DIRTY_VALUES)


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and their distinct categories, merchants and holder names after cleaning."""
    return audit.distinct_profile(clean_statements(spark, folder))


def parse_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's parsed purchase date."""
    return _preview_cleaning_step(
        spark, folder, cleaning.parse_purchase_dates, *DATE.key
    )


def add_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's purchase date with its day, month, quarter, year and weekday."""
    return cleaning.add_calendar_parts(parse_purchase_dates(spark, folder))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's parsed BRL amount, USD amount and exchange rate."""
    return _preview_cleaning_step(
        spark, folder, cleaning.normalize_amounts, *AMOUNT_TYPES
    )


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's cleaned category."""
    return _preview_cleaning_step(
        spark, folder, cleaning.clean_categories, "nome_categoria"
    )


def clean_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's cleaned merchant descriptor."""
    return _preview_cleaning_step(
        spark, folder, cleaning.clean_merchants, "nome_estabelecimento"
    )


def clean_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's cleaned holder name."""
    return _preview_cleaning_step(spark, folder, cleaning.clean_holders, "nome_titular")


def clean_card_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's cleaned card suffix."""
    return _preview_cleaning_step(
        spark, folder, cleaning.clean_card_suffixes, "final_cartao"
    )


def parse_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each line's installment text with the parsed installment number and count."""
    return _preview_cleaning_step(
        spark,
        folder,
        cleaning.parse_installments,
        "parcela_texto",
        "num_parcela",
        "total_parcelas",
    )
