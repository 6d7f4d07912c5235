"""Parse raw statement text into typed columns.

Every step is a projection: it preserves all rows, needs no shuffle and supports streaming input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, get, inline, isnull, lit, struct

from cardmart.functions.dates import calendar_parts
from cardmart.functions.parsing import (
    clean_name,
    parse_amount,
    parse_date,
    parse_installment,
)
from cardmart.schema import (
    AMOUNT_TYPES,
    DIMENSIONS,
    FACT_VALUES,
    LINE_KEY,
    NO_CATEGORY,
    NO_HOLDER,
    NO_MERCHANT,
)

CLEAN_COLUMNS = (
    *LINE_KEY,
    *(name for dimension in DIMENSIONS for name in dimension.attributes),
    *FACT_VALUES,
)


def parse_purchase_dates(lines: DataFrame) -> DataFrame:
    """Add ``data_completa``: the purchase date, or null if it cannot be parsed."""
    return lines.withColumn("data_completa", parse_date("data_compra"))


def add_calendar_parts(rows: DataFrame) -> DataFrame:
    """Add the day, month, quarter, year and weekday of ``data_completa``."""
    return rows.withColumns(calendar_parts("data_completa"))


def normalize_amounts(lines: DataFrame) -> DataFrame:
    """Parse both amounts and the exchange rate as decimals, using zero if missing or invalid."""
    zero = lit(0)
    return lines.withColumns(
        {
            name: coalesce(parse_amount(name, dtype), zero)
            for name, dtype in AMOUNT_TYPES.items()
        }
    )


def clean_categories(lines: DataFrame) -> DataFrame:
    """Trim categories and replace null, blank and ``-`` values with a placeholder."""
    return lines.withColumn(
        "nome_categoria", clean_name("nome_categoria", NO_CATEGORY, ("-", ""))
    )


def clean_merchants(lines: DataFrame) -> DataFrame:
    """Trim merchant descriptors and replace null and ``-`` with a placeholder; blanks stay empty."""
    merchant = clean_name("nome_estabelecimento", NO_MERCHANT, ("-",))
    return lines.withColumn("nome_estabelecimento", merchant)


def clean_holders(lines: DataFrame) -> DataFrame:
    """Trim holder names and replace nulls with a placeholder."""
    return lines.withColumn("nome_titular", clean_name("nome_titular", NO_HOLDER))


def clean_card_suffixes(lines: DataFrame) -> DataFrame:
    """Trim card suffixes, keeping them as strings to preserve leading zeros; nulls become empty."""
    return lines.withColumn("final_cartao", clean_name("final_cartao", ""))


def parse_installments(lines: DataFrame) -> DataFrame:
    """Add ``num_parcela`` and ``total_parcelas``, leaving ``parcela_texto`` unchanged."""
    parts = parse_installment("parcela_texto")
    return lines.withColumns(
        {"num_parcela": get(parts, 0), "total_parcelas": get(parts, 1)}
    )


def clean_statements(lines: DataFrame) -> DataFrame:
    """Apply every cleaning step. Columns other than the nine text fields pass through."""
    return (
        lines.transform(parse_purchase_dates)
        .transform(add_calendar_parts)
        .transform(clean_holders)
        .transform(clean_card_suffixes)
        .transform(clean_categories)
        .transform(clean_merchants)
        .transform(normalize_amounts)
        .transform(parse_installments)
        .drop("data_compra")
    )


def dirty_values(lines: DataFrame) -> DataFrame:
    """Return one row per date, amount or installment value that is missing or fails to parse.

    These are the values that cleaning replaces with null or zero.
    """
    parsed_columns = {
        "data_compra": parse_date("data_compra"),
        **{name: parse_amount(name, dtype) for name, dtype in AMOUNT_TYPES.items()},
        "parcela_texto": parse_installment("parcela_texto"),
    }
    flagged_df = lines.withColumns(
        {f"{name}_falhou": isnull(value) for name, value in parsed_columns.items()}
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_falhou" for name in parsed_columns
    )
    return (
        flagged_df.selectExpr(
            *LINE_KEY,
            f"stack({len(parsed_columns)}, {stack_args}) AS (campo, valor_original, falhou)",
        )
        .filter("falhou")
        .selectExpr(
            *LINE_KEY,
            "campo",
            "valor_original",
            "if(valor_original IS NULL, 'ausente', 'ilegivel') AS motivo",
        )
    )


def with_pushdown_barrier(clean_df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that filtering does not reparse their raw text.

    Spark would otherwise inline the parsing expression into the filter, but it cannot push the
    filter below the generator used here. The rows are unchanged.
    """
    other_columns = [name for name in clean_df.columns if name not in columns]
    return clean_df.select(*other_columns, inline(array(struct(*columns))))
