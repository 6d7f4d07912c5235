"""Date and calendar expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, month, quarter, trunc, year

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return day, month, quarter, year and English weekday name, keyed by warehouse column name."""
    return {
        "dia": dayofmonth(date_col),
        "mes": month(date_col),
        "trimestre": quarter(date_col),
        "ano": year(date_col),
        "dia_semana": expr(f"get(array{WEEKDAYS}, weekday({date_col}))"),
    }


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: str) -> Column:
    """Return a sequential month index in which December and the next January differ by one."""
    return expr(f"year({date_col}) * 12 + month({date_col})")
