"""Replay the full source history through the streaming jobs.

Each function takes a session and the source location, feeds the history to a new stream in
several batches, restarting the stream between them, and returns the stored output.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.dates import to_epoch_seconds, to_date, period_start
from ledgermart.functions.money import FLOWS, total
from ledgermart.operators.constraints import REASON
from ledgermart.plans.snapshots import GRAIN
from ledgermart.sources.bank import LEDGER, Bank
from ledgermart.sources.scratch import create_working_folder
from ledgermart.streaming.loads import (
    AccountDimension,
    DailySnapshot,
    LedgerIngest,
    MonthClose,
)
