"""Restore the lake's date partitions from raw messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from eventlake.plans.maintenance import backfill_days
from eventlake.plans.validation import classify_messages
from eventlake.sources.file_table import FileTable
from eventlake.sources.staging import parse_events


def restore_days(
    lake: FileTable,
    messages: DataFrame,
    start_date: date,
    end_date: date,
    *,
    keep_data: bool = False,
) -> DataFrame:
    """Backfill a date range with the rows a normal load of ``messages`` yields, bypassing staging.

    The range applies to event dates, and an event can arrive on any day, so pass the whole archive.
    Partitions are overwritten, and any late-arriving events missing from the input are lost.
    Returns the ``backfill_days`` report.
    """
    singleton_payload = concat(lit("["), "body", lit("]")).alias("payload")
    batches = classify_messages(messages).filter("accepted").select(singleton_payload)
    events = parse_events(batches, keep_data=keep_data, carry=[])
    return backfill_days(lake, events, start_date, end_date, keep_data=keep_data)
