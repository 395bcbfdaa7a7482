"""Predict customer inactivity from account activity."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    get,
    isnotnull,
    least,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from ledgermart.functions.dates import CALENDAR, to_date
from ledgermart.functions.money import coalesce_zero
from ledgermart.models.fitting import fit_probability
from ledgermart.session import run_concurrently
from ledgermart.sources.scratch import Scratch

RECENT_DAYS = (30, 90, 180, 365)

# Longer inactivity adds no signal. This cap is also imputed for customers with no postings.
MAX_INACTIVE_DAYS = 3 * 365


def score_inactivity(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    scratch: Scratch,
    num_folds: int = 3,
) -> DataFrame:
    """Return each customer's inactivity probability, whether ``is_active`` is set, missing or stale.

    Customers are assigned to ``num_folds`` folds by a hash of their ID. Each fold is scored by a model
    trained only on the other folds, so a customer's own label never leaks into their score.
    """
    as_of_date = (
        ledger.agg(F.max(to_date("posted_at"))).first()[0] or CALENDAR.first_day
    )
    features = _build_features()
    features_df = scratch.freeze(
        customers.join(
            _aggregate_activity(ledger, accounts, as_of_date), "customer_id", "left"
        )
        .withColumns(
            {
                **features,
                "fold": pmod(xxhash64("customer_id"), lit(num_folds)).cast("int"),
            }
        )
        .select("customer_id", "is_active", "fold", *features)
    )
    labelled_df = features_df.filter(isnotnull("is_active")).withColumn(
        "inactive", ~col("is_active")
    )
    training_sets = (
        labelled_df.filter(col("fold") != fold) for fold in range(num_folds)
    )
    scores = run_concurrently(
        ledger.sparkSession,
        *(
            partial(fit_probability, train_df, list(features), "inactive")
            for train_df in training_sets
        ),
    )
    return features_df.select(
        "customer_id", "is_active", get(array(*scores), "fold").alias("inactive_score")
    )


def _aggregate_activity(
    ledger: DataFrame, accounts: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each customer's account count, total and recent posting counts, and days since the last posting."""
    # Cap future-dated transactions at their posting date, since they are no evidence of later activity.
    age_days = datediff(
        lit(as_of_date), least("transaction_date", to_date("posted_at"))
    )
    counts = {"postings": F.count("*")} | {
        f"postings_{days}": count_if(age_days < days) for days in RECENT_DAYS
    }
    account_activity = ledger.groupBy("account_id").agg(
        F.min(age_days).alias("silence"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return (
        accounts.join(account_activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accounts"),
            F.min("silence").alias("silence"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def _build_features() -> dict[str, Column]:
    count_cols = ("accounts", "postings", *(f"postings_{days}" for days in RECENT_DAYS))
    return {f"log_{name}": log1p(coalesce_zero(name)) for name in count_cols} | {
        "has_accounts": isnotnull("accounts").cast("double"),
        "has_postings": isnotnull("postings").cast("double"),
        "log_silence": log1p(least("silence", lit(MAX_INACTIVE_DAYS))),
    }
