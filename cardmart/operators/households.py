"""Group accounts into households based on shared cardholder names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardmart.functions.money import money_sum
from cardmart.functions.paths import extract_account
from cardmart.operators.graph import with_component_totals
from cardmart.operators.joins import lookup
from cardmart.schema import CORPORATE_HOLDER, NO_HOLDER
from cardmart.session import materialize, materialize_unless_small

# Case-insensitive match for empty or placeholder names that do not identify a person.
_GENERIC_HOLDER_PATTERN = rf"(?i)\A(?:{NO_HOLDER}|{CORPORATE_HOLDER}|-)?\z"


def linked_accounts(clean_df: DataFrame) -> DataFrame:
    """Return each account with its household: all accounts reachable through shared holder names.

    Each of a holder's accounts is linked only to that holder's first account, so the edge count
    grows linearly rather than quadratically with the number of accounts.
    """
    spend = money_sum("greatest(valor_brl, 0)").alias("_spend")
    by_holder = clean_df.groupBy(extract_account().alias("conta"), "nome_titular")
    account_holders_df = materialize(by_holder.agg(spend), "holdings")

    named_holders_df = account_holders_df.filter(
        ~col("nome_titular").rlike(_GENERIC_HOLDER_PATTERN)
    )
    first_accounts_df = materialize_unless_small(
        named_holders_df.groupBy("nome_titular").agg(F.min("conta").alias("_first")),
        "people",
    )
    edges_df = lookup(named_holders_df, first_accounts_df, ["nome_titular"]).selectExpr(
        "conta AS a", "_first AS b"
    )

    # Count each holder only on their first account, so they are counted once per household.
    accounts_df = (
        account_holders_df.selectExpr("conta", "_spend", "0 AS _names")
        .unionByName(
            first_accounts_df.selectExpr(
                "_first AS conta", "0 AS _spend", "1 AS _names"
            )
        )
        .groupBy("conta")
        .agg(F.sum("_spend").alias("_spend"), F.sum("_names").alias("_names"))
        .withColumn("node", col("conta"))
    )
    aggregations = {
        "grupo": F.min("conta"),
        "qtd_contas": count("*"),
        "qtd_titulares": F.sum("_names"),
        "total_grupo": money_sum("_spend"),
    }
    return with_component_totals(accounts_df, edges_df, aggregations).select(
        "conta", *aggregations
    )
