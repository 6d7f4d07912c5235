"""Table schemas, labels and relationships of the statement warehouse.

Table, column and label names are Portuguese because statements and BI models bind to them.
"""

from dataclasses import dataclass

STATEMENT_PATTERN = "Fatura_*.csv"

# Maps the nine text columns of a statement to their CSV header names, in standard order.
FILE_HEADERS = {
    "data_compra": "Data de Compra",
    "nome_titular": "Nome no Cartão",
    "final_cartao": "Final do Cartão",
    "nome_categoria": "Categoria",
    "nome_estabelecimento": "Descrição",
    "parcela_texto": "Parcela",
    "valor_usd": "Valor (em US$)",
    "cotacao": "Cotação (em R$)",
    "valor_brl": "Valor (em R$)",
}
TEXT_COLUMNS = tuple(FILE_HEADERS)

# A statement line is identified by its source file and its position in that file.
LINE_KEY = ("arquivo_origem", "linha_origem")

# Placeholder labels for missing names.
NO_CATEGORY = "Não categorizado"
NO_MERCHANT = "Não informado"
NO_HOLDER = "Desconhecido"

# Payment type labels.
PAID_UPFRONT = "À Vista"
PAID_IN_INSTALLMENTS = "Parcelado"
SHORT_PLAN = "Parcelado (2–6x)"
LONG_PLAN = "Parcelado (7x+)"

# The holder name printed on corporate cards, shared by many unrelated accounts.
CORPORATE_HOLDER = "CARTAO EMPRESARIAL"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
AMOUNT_TYPES = {"valor_brl": MONEY, "valor_usd": MONEY, "cotacao": "decimal(18,4)"}

FACT = "fato_transacao"

# Audit and lineage tables that loads write alongside the data.
LOADED_FILES = "arquivos_carregados"
REJECTED_FILES = "arquivos_rejeitados"
ORIGINS = "fato_origem"

_REISSUE_COLUMNS = {
    "arquivo_origem": "string",
    "versao": "int",
    "linha_origem": "bigint",
    "recebido_em": "timestamp_ntz",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
}

TABLE_COLUMNS = {
    "statement_files": {
        "arquivo_origem": "string",
        "recebido_em": "timestamp_ntz",
        "conteudo": "string",
    },
    "statement_lines": {
        "arquivo_origem": "string",
        "linha_origem": "bigint",
        "recebido_em": "timestamp_ntz",
        **dict.fromkeys(TEXT_COLUMNS, "string"),
    },
    "statement_reissues": _REISSUE_COLUMNS,
    "stored_reissues": _REISSUE_COLUMNS,
    "dim_data": {
        "id_data": "bigint",
        "data_completa": "date",
        "dia": "int",
        "mes": "int",
        "trimestre": "int",
        "ano": "int",
        "dia_semana": "string",
    },
    "dim_titular": {
        "id_titular": "bigint",
        "nome_titular": "string",
        "final_cartao": "string",
    },
    "dim_categoria": {"id_categoria": "bigint", "nome_categoria": "string"},
    "dim_estabelecimento": {
        "id_estabelecimento": "bigint",
        "nome_estabelecimento": "string",
    },
    FACT: {
        "id_transacao": "bigint",
        "id_data": "bigint",
        "id_titular": "bigint",
        "id_categoria": "bigint",
        "id_estabelecimento": "bigint",
        **AMOUNT_TYPES,
        "parcela_texto": "string",
        "num_parcela": "int",
        "total_parcelas": "int",
    },
    ORIGINS: {
        "id_transacao": "bigint",
        "arquivo_origem": "string",
        "linha_origem": "bigint",
        "versao": "int",
    },
}
FACT_COLUMNS = tuple(TABLE_COLUMNS[FACT])
FACT_VALUES = tuple(name for name in FACT_COLUMNS if not name.startswith("id_"))


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )


def get_id_column(table: str) -> str:
    """Return the primary key column of a warehouse table."""
    return next(iter(TABLE_COLUMNS[table]))


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key (``id``) and natural key (``key``)."""

    table: str
    id: str
    key: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(name for name in TABLE_COLUMNS[self.table] if name != self.id)


DATE = Dimension("dim_data", "id_data", ("data_completa",))
HOLDER = Dimension("dim_titular", "id_titular", ("nome_titular", "final_cartao"))
CATEGORY = Dimension("dim_categoria", "id_categoria", ("nome_categoria",))
MERCHANT = Dimension(
    "dim_estabelecimento", "id_estabelecimento", ("nome_estabelecimento",)
)

DIMENSIONS = (DATE, HOLDER, CATEGORY, MERCHANT)
DIMENSION_IDS = tuple(dimension.id for dimension in DIMENSIONS)
NATURAL_KEYS = tuple(name for dimension in DIMENSIONS for name in dimension.key)
WAREHOUSE_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)


def get_attribute_dimension(attribute: str) -> Dimension:
    """Return the dimension that contains an attribute."""
    for dimension in DIMENSIONS:
        if attribute in dimension.attributes:
            return dimension
    valid_names = ", ".join(
        name for dimension in DIMENSIONS for name in dimension.attributes
    )
    raise ValueError(
        f"{attribute!r} is not a dimension attribute; choose from {valid_names}"
    )
