"""Source data profiling. Uses bounded-size sketches to avoid shuffling the rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    year,
)

from ledgermart.functions.conversions import (
    INT,
    SMALLINT,
    UNSIGNED_BYTE,
    decimal_type,
    count_out_of_range,
)
from ledgermart.functions.dates import to_date
from ledgermart.functions.money import is_inflow, is_nonzero_amount, roll_up
from ledgermart.functions.sketches import distinct_sketch, lane
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import Scratch

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Spark's quantile summaries cannot be merged in two stages, so cap the number that a single task must merge.
MAX_SKETCHING_TASKS = 8_192

# Amounts below this limit round-trip through a double without losing cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in one scan."""
    profile_exprs = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            distinct_sketch(name).alias("sketch"),
        )
        for name in df.columns
    )
    partial_profiles = (
        df.groupBy(lane())
        .agg(array(*profile_exprs).alias("profiles"))
        .select(inline("profiles"))
    )
    # Ensure every column is listed even when the table is empty.
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "distinct_estimate"
    )
    by_column = partial_profiles.unionByName(
        column_names, allowMissingColumns=True
    ).groupBy("column_name")
    return by_column.agg(*roll_up("row_count", "null_count"), distinct_estimate)


def find_hot_accounts(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all accounts with at least ``share`` of a posting year's rows, and none with under half that share.

    The frequent-items sketch has an error below a tenth of ``share``, so a threshold of
    ``0.75 * share`` satisfies both guarantees.
    """
    sketch = expr(f"approx_top_k_accumulate(account_id, {int(40 / share)})")
    top_accounts = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {int(2 / share)})"
    )
    return (
        ledger.groupBy(year(to_date("posted_at")).alias("posted_year"), lane())
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("posted_year")
        .agg(F.sum("rows").alias("year_rows"), top_accounts.alias("heaviest"))
        .select("posted_year", "year_rows", inline("heaviest"))
        .filter(col("count") >= 0.75 * share * col("year_rows"))
        .select(
            "posted_year",
            col("item").alias("account_id"),
            "year_rows",
            col("count").alias("row_estimate"),
        )
    )


def estimate_amount_quantiles(
    ledger: DataFrame,
    accounts: DataFrame,
    scratch: Scratch,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of absolute amounts per currency and direction, with rank error at most 1 / ``accuracy``.

    Each quantile is an amount present in the data. The sketch uses doubles, so in the rare case that a
    quantile is too large for a double to represent exactly, a second pass recovers the original amount.
    """
    group_cols = ["currency_id", "direction"]
    nonzero_postings = lookup(
        ledger.filter(is_nonzero_amount()),
        accounts.select("account_id", "currency_id"),
        "account_id",
        "inner",
    ).select(
        "currency_id",
        when(is_inflow(), "inflow").otherwise("outflow").alias("direction"),
        F.abs("amount").alias("size"),
    )
    size_as_double = col("size").cast("double")
    percentiles = percentile_approx(size_as_double, list(quantiles.values()), accuracy)
    estimates = scratch.freeze(
        nonzero_postings.coalesce(MAX_SKETCHING_TASKS)
        .groupBy(group_cols)
        .agg(
            count("*").alias("row_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
    if estimates.filter(
        array_max(array(*quantiles)) >= _MAX_EXACT_DOUBLE_AMOUNT
    ).isEmpty():
        return estimates.withColumns(
            {
                name: col(name).cast(nonzero_postings.schema["size"].dataType)
                for name in quantiles
            }
        )

    # A struct key makes the join null-safe, so rows with a null currency still match.
    join_key = struct(*group_cols).alias("group")
    joined = lookup(
        nonzero_postings.select(join_key, "size"),
        estimates.select(join_key, "*"),
        "group",
        "inner",
    )
    return joined.groupBy(*group_cols, "row_count").agg(
        *(
            F.min(when(size_as_double == col(name), col("size"))).alias(name)
            for name in quantiles
        )
    )


def downcast_ledger(ledger: DataFrame) -> DataFrame:
    """Downcast the ledger to narrower types. Out-of-range values become null and are counted in ``failed_count``."""
    posted_date = to_date("posted_at")
    conversions = [
        (col("account_id"), INT),
        (col("location_id"), SMALLINT),
        (col("amount"), decimal_type(10, 3)),
        (datediff(posted_date, "transaction_date"), UNSIGNED_BYTE),
    ]
    account_id, location_id, amount, lag_days = (
        target_type.convert(value) for value, target_type in conversions
    )
    return ledger.select(
        "account_id",
        "transaction_date",
        account_id.alias("account_int"),
        location_id.alias("location_small"),
        amount.alias("amount_narrow"),
        posted_date.alias("posted_date"),
        lag_days.alias("lag_tiny"),
        is_nonzero_amount().alias("amount_bit"),
        count_out_of_range(conversions).alias("failed_count"),
    )
