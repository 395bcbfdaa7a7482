"""Enrich ledger rows and accounts with channels, ATM flags, owners and regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from ledgermart.functions.money import is_outflow
from ledgermart.operators.joins import HotKeys, fits_broadcast, lookup
from ledgermart.sources.bank import Bank
from ledgermart.sources.scratch import Scratch

# Channel names are matched exactly, so "atm" and "Lobby ATM" are different channels.
ATM = "ATM"


def _get_channels(bank: Bank) -> DataFrame:
    return bank.location_type.withColumnRenamed("location_type_name", "channel")


def get_channel_locations(bank: Bank, channels: Sequence[str]) -> DataFrame:
    """Return the locations whose type name is in ``channels``."""
    matching_types = _get_channels(bank).filter(col("channel").isin(*channels))
    return lookup(bank.location, matching_types, "location_type_id", "left_semi")


def get_atm_locations(bank: Bank) -> DataFrame:
    """Return the ATM location IDs.

    Spark estimates as many ATMs as there are locations. If that estimate is too large to broadcast,
    the result is materialized to get its actual size.
    """

    def compute_atm_locations() -> DataFrame:
        atms = get_channel_locations(bank, [ATM]).select("location_id")
        return atms if fits_broadcast(atms) else Scratch(bank.spark).freeze(atms)

    return bank.once("ATM locations", compute_atm_locations)


def with_atm_flag(bank: Bank, postings: DataFrame | None = None) -> DataFrame:
    """Add an ``at_atm`` flag marking ATM outflows to ``postings``, which defaults to the ledger.

    If the ATMs cannot be broadcast, only outflows with a non-null location are joined.
    """
    df, profile = (
        (bank.ledger, bank.ledger_keys) if postings is None else (postings, None)
    )
    atms = get_atm_locations(bank).withColumn("at_atm", lit(True))
    is_candidate = coalesce(is_outflow() & isnotnull("location_id"), lit(False))
    if fits_broadcast(atms):
        flagged = lookup(df, atms, "location_id")
    else:
        joined = lookup(df.filter(is_candidate), atms, "location_id", profile=profile)
        flagged = joined.unionByName(df.filter(~is_candidate), allowMissingColumns=True)
    return flagged.withColumn("at_atm", isnotnull("at_atm") & is_candidate)


def get_atm_withdrawals(
    bank: Bank, postings: DataFrame, profile: HotKeys | None = None
) -> DataFrame:
    """Filter ``postings`` to ATM outflows. ``profile`` defaults to the hot keys of the bank's ledger."""
    outflows = postings.filter(is_outflow())
    return lookup(
        outflows,
        get_atm_locations(bank),
        "location_id",
        "left_semi",
        profile or bank.ledger_keys,
    )


def with_channel(
    bank: Bank,
    postings: DataFrame,
    how: str = "left",
    locations: DataFrame | None = None,
) -> DataFrame:
    """Add ``channel``, the location type name, to ledger rows. ``how="inner"`` drops rows without a type."""
    locations = bank.location if locations is None else locations
    joined = lookup(postings, locations, "location_id", how, bank.ledger_keys)
    return lookup(
        joined, _get_channels(bank), "location_type_id", how, profile=locations
    ).drop("location_type_id")


def with_city(bank: Bank, people: DataFrame) -> DataFrame:
    """Denormalize city attributes into each person's row. Rows without a matching city are dropped."""
    return lookup(people, bank.city, "city_id", "inner").drop("city_id")


def get_account_regions(bank: Bank, how: str) -> DataFrame:
    """Return each account's currency and its owner's region. ``how="inner"`` requires a matching owner and city."""
    regions = with_city(bank, bank.customer.select("customer_id", "city_id")).select(
        "customer_id", "region"
    )
    accounts = bank.account.select("account_id", "customer_id", "currency_id")
    return lookup(accounts, regions, "customer_id", how).drop("customer_id")
