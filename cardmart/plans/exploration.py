"""Jobs that audit, denormalize or filter a stored warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import audit, star
from cardmart.schema import CORPORATE_HOLDER, DIMENSIONS, NO_HOLDER, Dimension
from cardmart.sources.tables import read_warehouse, register_views

UNATTRIBUTED_SPEND = {"nome_titular": (CORPORATE_HOLDER, NO_HOLDER), "ano": (2023,)}

YEARLY_SPEND_SQL = """
    WITH cards AS (
        SELECT id_titular, ano, count(*) AS lines, sum(valor_brl) AS amount
        FROM fato_transacao JOIN dim_data USING (id_data)
        WHERE valor_brl > 0
        GROUP BY id_titular, ano
    )
    SELECT nome_titular, ano, count(*) AS qtd_cartoes, sum(lines) AS qtd_compras,
           CAST(sum(amount) AS decimal(28,2)) AS total_gasto
    FROM cards JOIN dim_titular USING (id_titular)
    GROUP BY nome_titular, ano
"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of the five tables, failing if a table or a column is missing."""
    return audit.table_counts(read_warehouse(spark, folder, verify=True))


def table_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all five tables and compute checksums that can be used to verify a copy."""
    return audit.table_checksums(read_warehouse(spark, folder, verify=True))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four foreign key relationships for orphan fact rows and duplicate dimension ids."""
    return audit.check_relationships(read_warehouse(spark, folder))


def star_join(
    spark: SparkSession, folder: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Denormalize the fact table and the given dimensions into one wide table."""
    return star.star_join(read_warehouse(spark, folder), dimensions)


def slice_warehouse(
    spark: SparkSession, folder: str, slicers: star.Slicers = UNATTRIBUTED_SPEND
) -> DataFrame:
    """Filter fact rows by dimension attributes; by default, 2023 rows with no individual holder."""
    return star.slice_warehouse(read_warehouse(spark, folder), slicers).fact


def run_sql(
    spark: SparkSession, folder: str, query: str = YEARLY_SPEND_SQL
) -> DataFrame:
    """Run Spark SQL against views of the five tables; by default, yearly spend per holder."""
    register_views(read_warehouse(spark, folder))
    return spark.sql(query)


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows with a positive amount."""
    return star.filter_purchases(read_warehouse(spark, folder).fact)


def credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows with a negative amount."""
    return star.filter_credits(read_warehouse(spark, folder).fact)


def foreign_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows charged in US dollars."""
    return star.filter_foreign_lines(read_warehouse(spark, folder).fact)


def add_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Label each fact row as an upfront payment or a short or long installment plan."""
    return star.add_payment_type(read_warehouse(spark, folder).fact)
