"""Jobs that change stored tables: merges, corrections, backfills, and publishing events again.

Merged and overwritten tables are versioned (``marquee.sources.versions``), so each of these may stop at any moment and run
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.plans.catalog_topic import catalog_current, catalog_price_history, update_price_history
from marquee.plans.landing import encode_events, unencodable_events
from marquee.plans.registrations import registration_counts, upsert_user_dimension, user_dimension
from marquee.plans.sales import item_sales, merge_late_windows
from marquee.sources.sinks import write_snapshot
from marquee.sources.versions import VersionedTable


def merge_catalog(table: VersionedTable, publish: DataFrame, version: int | None = None) -> None:
    """Bring the current catalog up to date with one publish, a batch of catalog messages."""
    table.merge(catalog_current(publish), ["item_id"], version)


def merge_users(table: VersionedTable, batch: DataFrame, landed: DataFrame, version: int | None = None) -> None:
    """Bring the user dimension up to date with a batch of registrations; ``landed`` are all so far, the batch's among them."""
    current = table.read(version)
    table.write(user_dimension(landed) if current is None else upsert_user_dimension(current, batch, landed), version)


def extend_price_history(table: VersionedTable, publish: DataFrame, version: int | None = None) -> None:
    """Add one publish to the history of list prices."""
    current = table.read(version)
    table.write(catalog_price_history(publish) if current is None else update_price_history(current, publish), version)


def correct_sales(table: VersionedTable, carts: DataFrame, checkouts: DataFrame, messages: DataFrame) -> None:
    """Correct the hours of the item sales table that late carts or checkouts changed."""
    current = table.read()
    table.write(item_sales(carts, checkouts, messages) if current is None else merge_late_windows(current, carts, checkouts, messages))


def backfill_registrations(table: VersionedTable, registrations: DataFrame, slide: str | None = None) -> None:
    """Count registrations again and replace the windows from the first to the last of them."""
    table.overwrite(registration_counts(registrations, slide=slide) if slide else registration_counts(registrations), "window_start")


def publish_events(tables: dict[str, DataFrame], folder: str) -> None:
    """Write event tables as framed Avro messages, a folder for each topic, for replays.

    ``folder/unencodable`` lists the rows that miss a field and cannot be sent.  A rerun replaces all of it.
    """
    for topic, rows in tables.items():
        write_snapshot(encode_events({topic: rows}), f"{folder}/{topic}")
    write_snapshot(unencodable_events(tables), f"{folder}/unencodable")
