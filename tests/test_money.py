"""Tests comparing monetary aggregates with Python's exact decimal arithmetic."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgermart.functions.money import inflow_outflow_measures, is_inflow, sum_amount_if
from tests.support import frame

MAX_AMOUNT = Decimal("9999999999999999.99")
BOUNDARY_AMOUNTS = [
    sign * Decimal(magnitude)
    for magnitude in ("0", "0.01", "999.99", "1000", "1000.01", MAX_AMOUNT)
    for sign in (1, -1)
]
AMOUNTS = (
    st.none()
    | st.sampled_from(BOUNDARY_AMOUNTS)
    | st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2)
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(amounts=st.lists(AMOUNTS, max_size=40))
def test_flows_are_exact_to_the_cent(spark, amounts):
    postings_df = frame(
        spark, "amount DECIMAL(18,2)", [(amount,) for amount in amounts]
    )
    inflows = [amount for amount in amounts if amount and amount > 0]
    outflows = [amount for amount in amounts if amount and amount < 0]
    expected = (
        len(inflows),
        sum(inflows),
        len(outflows),
        sum(outflows),
        sum(inflows + outflows),
    )
    assert (
        postings_df.agg(*inflow_outflow_measures(), sum_amount_if()).first() == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_supports_totals_beyond_int64_cents_and_raises_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)

    def sum_max_amounts(row_count: int) -> Decimal:
        return (
            session.range(row_count)
            .select(lit(MAX_AMOUNT).alias("amount"))
            .agg(sum_amount_if(is_inflow()))
            .first()[0]
        )

    assert sum_max_amounts(500_000) == 500_000 * MAX_AMOUNT
    with pytest.raises(Exception, match="too large"):
        sum_max_amounts(1_000_000)
