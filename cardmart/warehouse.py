"""A container for the star schema's tables, accepted and returned by operators."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from cardmart.schema import FACT


class Warehouse:
    """Four dimension tables and one fact table, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """Create a warehouse from a mapping of table names to DataFrames."""
        return cls(dict(tables).__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @property
    def fact(self) -> DataFrame:
        return self[FACT]

    def with_fact(self, fact_df: DataFrame) -> "Warehouse":
        """Return a warehouse with the same dimensions and a new fact table, usually a subset."""
        return Warehouse(lambda table: fact_df if table == FACT else self[table])
