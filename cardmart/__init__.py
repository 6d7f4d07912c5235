"""A credit-card statement warehouse and its analytics, as PySpark jobs."""

from cardmart.session import get_session
from cardmart.sources.store import TableStore
from cardmart.sources.tables import read_warehouse, register_views, write_warehouse
from cardmart.warehouse import Warehouse

__all__ = [
    "TableStore",
    "Warehouse",
    "get_session",
    "read_warehouse",
    "register_views",
    "write_warehouse",
]
