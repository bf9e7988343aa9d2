"""Fact stream definitions and conversion of their amounts to GBP.

Deposits, withdrawals, fees and feed messages use different column names. A `FactLayout`
maps each schema to common roles, so that the same pricing logic applies to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from flowledger.functions.instants import (
    date_time_to_epoch_ms,
    month_label,
    to_epoch_ms,
)
from flowledger.operators.rates import RateLookup
from flowledger.sources.tables import (
    FEE_SCHEMA,
    PAYMENT_FEED_SCHEMA,
    TRANSACTION_SCHEMA,
)

# Rate ids are not necessarily unique, so the rate's start time is kept as well.
RATE_COLUMNS = ("fx_rate_id", "fx_rate", "fx_valid_from_ms")
PRICE_COLUMNS = (*RATE_COLUMNS, "gbp_amount")
MATCH_COLUMNS = ("fx_instant_ms", "fx_rate_id", "fx_rate", "fx_quarantine_reason")
BAD_KEY = "bad_key"


@dataclass(frozen=True)
class FactLayout:
    """A fact table's columns, and the names of its id, date, currency, amount and time-of-day columns."""

    columns: tuple[str, ...]
    key: str
    date: str
    currency: str
    amount: str
    time: str | None = None

    def instant(self) -> Column:
        """Return the settlement time in UTC epoch milliseconds."""
        return (
            date_time_to_epoch_ms(self.date, self.time)
            if self.time
            else to_epoch_ms(self.date)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename columns to the schema shared by all streams: fact_id, fact_date, currency, amount_ccy."""
        return df.selectExpr(
            f"{self.key} as fact_id",
            f"date({self.date}) as fact_date",
            f"{self.currency} as currency",
            f"{self.amount} as amount_ccy",
            f"* except ({self.key}, {self.date}, {self.currency}, {self.amount})",
        )


TRANSACTION_LAYOUT = FactLayout(
    tuple(TRANSACTION_SCHEMA),
    "transaction_id",
    "tx_date",
    "tx_currency",
    "tx_value_ccy",
    time="tx_time",
)
FEE_LAYOUT = FactLayout(
    tuple(FEE_SCHEMA), "fee_id", "fee_date", "fee_currency", "fee_amount_ccy"
)
FEED_MESSAGE_LAYOUT = FactLayout(
    tuple(PAYMENT_FEED_SCHEMA), "fact_id", "occurred_at", "currency", "amount_ccy"
)


@dataclass(frozen=True)
class FactStream:
    """A source of facts and the warehouse tables that store them."""

    name: str
    source: str
    layout: FactLayout
    kind_column: str | None = None

    @property
    def raw_table(self) -> str:
        return f"raw.{self.name}"

    @property
    def out_of_period_table(self) -> str:
        return f"raw.{self.name}_out_of_period"

    @property
    def live_table(self) -> str:
        return f"live.{self.name}"

    @property
    def match_table(self) -> str:
        return f"core.{self.name}_fx"

    @property
    def promoted_table(self) -> str:
        return f"shape.{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"shape.{self.name}_quarantine"

    @property
    def dropped_table(self) -> str:
        return f"shape.{self.name}_dropped"

    def month_slice(self) -> Column:
        """Return an ingested fact's partition value: its month, or 'all' for fees, which are not ingested by month."""
        return (
            lit("all") if self.layout is FEE_LAYOUT else month_label(self.layout.date)
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the `stream` column: 'deposit', 'withdrawal' or 'fee'."""
        return df.selectExpr(f"{self.kind_column or repr(self.name)} as stream", "*")

    def conform(self, df: DataFrame) -> DataFrame:
        """Add `stream` and rename columns so that the result can be unioned with other streams."""
        return self.layout.conform(self.tag(df))


DEPOSITS = FactStream("deposit", "deposits", TRANSACTION_LAYOUT)
WITHDRAWALS = FactStream("withdrawal", "withdrawals", TRANSACTION_LAYOUT)
FEES = FactStream("fee", "fees", FEE_LAYOUT)
FEED = FactStream(
    "feed_fact", "payment_feed", FEED_MESSAGE_LAYOUT, kind_column="fact_kind"
)
TRANSACTION_STREAMS = (DEPOSITS, WITHDRAWALS)
STREAMS = (DEPOSITS, WITHDRAWALS, FEES)


def match_rates(
    df: DataFrame, layout: FactLayout, rate_lookup: RateLookup
) -> DataFrame:
    """Add each row's settlement time and either the effective FX rate or the reason no rate matched."""
    return rate_lookup.match(
        df.withColumn("fx_instant_ms", layout.instant()), layout.currency, layout.key
    )


def apply_rates(
    matched_df: DataFrame, layout: FactLayout, trusted: str = "true"
) -> DataFrame:
    """Populate either the price columns or `quarantine_reason`, never both, on the output of `match_rates`.

    Reasons in order of precedence: a key that fails the `trusted` predicate, a missing rate, a missing amount.
    Zero and negative amounts are priced.
    """
    is_eligible = f"{trusted} and {layout.amount} is not null"
    column_exprs = {
        column: f"if({is_eligible}, {column}, null)" for column in RATE_COLUMNS
    } | {
        "gbp_amount": f"if({trusted}, {layout.amount} * fx_rate, null)",
        "quarantine_reason": f"""
            coalesce(if({trusted}, null, '{BAD_KEY}'), fx_quarantine_reason, if({is_eligible}, null, 'amount_missing'))""",
    }
    return matched_df.withColumns(
        {column: expr(sql) for column, sql in column_exprs.items()}
    ).drop("fx_quarantine_reason")


def price_facts(
    df: DataFrame, layout: FactLayout, rate_lookup: RateLookup
) -> DataFrame:
    """Match facts to their FX rates and convert them to GBP with `apply_rates`."""
    return apply_rates(match_rates(df, layout, rate_lookup), layout)


def get_promoted_facts(
    df: DataFrame, layout: FactLayout, rate_lookup: RateLookup
) -> DataFrame:
    """Return only the rows that `price_facts` prices successfully."""
    return (
        price_facts(df, layout, rate_lookup)
        .filter("gbp_amount is not null")
        .drop("quarantine_reason")
    )
