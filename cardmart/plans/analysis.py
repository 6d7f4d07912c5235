"""Jobs that analyse billing, charges, merchants, categories and trends."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import (
    baskets,
    billing,
    categories,
    charges,
    drift,
    foreign,
    households,
    merchants,
    reissues,
    sketches,
    trends,
)
from cardmart.plans.cleaning import clean_statements
from cardmart.sources.publishing import publish
from cardmart.sources.tables import (
    read_statement_lines,
    read_statement_reissues,
    read_warehouse,
)

RECATEGORIZED_FACT = "fato_transacao_categorizado"


def statement_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statement totals and running account balances, and report missing months."""
    return billing.statement_balances(clean_statements(spark, folder))


def payment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each month's bill as fully paid, partially paid or unpaid."""
    return billing.payment_coverage(clean_statements(spark, folder))


def billing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile spend by purchase month with spend by billing month."""
    return billing.billing_lag(clean_statements(spark, folder))


def installment_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild installment plans and find installments that were skipped or billed twice."""
    return billing.installment_plans(read_warehouse(spark, folder))


def future_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Project each account's outstanding installments over the next two years."""
    return billing.future_installments(clean_statements(spark, folder))


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate charges."""
    return charges.duplicate_charges(read_warehouse(spark, folder))


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Match each credit to the purchase that it reverses."""
    return charges.match_refunds(read_warehouse(spark, folder))


def net_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly spend per holder net of refunds, reporting bill payments separately."""
    return charges.net_spend(read_warehouse(spark, folder))


def recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Detect subscriptions of three months or more."""
    return charges.recurring_charges(read_warehouse(spark, folder))


def subscription_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find subscription price changes and their annualized cost."""
    return charges.subscription_price_changes(read_warehouse(spark, folder))


def foreign_purchase_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each USD purchase to its fee and compute the effective exchange rate."""
    return foreign.foreign_purchase_costs(read_warehouse(spark, folder))


def exchange_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each USD line against its stated exchange rate and the day's typical rate."""
    return foreign.exchange_rate_audit(read_warehouse(spark, folder))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly spend per category, with MoM and YoY change and the YTD total."""
    return trends.category_trends(read_warehouse(spark, folder))


def rolling_card_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's rolling 30-day spend."""
    return trends.rolling_card_spend(read_warehouse(spark, folder))


def card_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly cohort of new cards."""
    return trends.card_cohort_retention(read_warehouse(spark, folder))


def top_merchants_per_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten merchants for each holder."""
    return merchants.top_merchants_per_holder(read_warehouse(spark, folder))


def merchant_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all merchants with their cumulative share of spend to measure concentration."""
    return merchants.merchant_concentration(read_warehouse(spark, folder))


def merchant_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group merchant descriptors that are aliases of the same business."""
    return merchants.merchant_alias_groups(read_warehouse(spark, folder))


def merchant_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each merchant's category history with validity periods."""
    return categories.merchant_category_history(read_warehouse(spark, folder))


def purchase_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag purchases that are unusually large for their category."""
    return categories.purchase_outliers(read_warehouse(spark, folder))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of categories that frequently co-occur on a card within a month."""
    return baskets.frequent_category_sets(read_warehouse(spark, folder))


def category_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Detect warehouse categories that were renamed in the staged statements."""
    return drift.category_renames(
        read_warehouse(spark, folder), clean_statements(spark, folder)
    )


def card_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find cards in the staged lines that are spelling variants of a more frequent card."""
    return drift.card_spelling_variants(clean_statements(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts connected by shared holders into households."""
    return households.linked_accounts(clean_statements(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct cards and merchants per category and month, with totals."""
    return sketches.approx_distinct_counts(read_warehouse(spark, folder))


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per category and year."""
    return sketches.approx_ticket_quantiles(read_warehouse(spark, folder))


def approx_frequent_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent merchants in the staged lines, before any dimension is built."""
    return sketches.approx_frequent_merchants(clean_statements(spark, folder))


def reissue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the charges that each reissued statement added or removed."""
    lines_df = read_statement_lines(spark, folder)
    return reissues.reissue_changes(lines_df, read_statement_reissues(spark, folder))


def fill_missing_categories(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish a copy of the fact table, imputing missing categories from the merchant's usual one."""
    filled_df = categories.fill_missing_categories(read_warehouse(spark, folder))
    published_df = publish(spark, {RECATEGORIZED_FACT: filled_df}, target).read(
        RECATEGORIZED_FACT
    )
    return published_df.select("id_transacao", "id_categoria", "preenchida")
