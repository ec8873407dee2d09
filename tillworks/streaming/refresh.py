"""Incremental batch refresh of a customer rollup from log offsets, without a streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct

from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.plans.events import (
    POSITION_COLUMNS,
    ROLLUP_FIELDS,
    rollup_from_sums,
    rollup_sums,
    parse_sale_events,
)
from tillworks.plans.offsets import (
    Offsets,
    end_offsets,
    get_group_offsets,
    build_offsets_table,
    is_unread,
)
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import UpsertTable, RunningTotalsTable
from tillworks.sinks.files import VersionedTables
from tillworks.sources.event_log import EventLog
from tillworks.storage import materialize


class StoredRollup:
    """Stores per-customer `sums` as of a consumer group's offsets, and the underlying `events` keyed by ID.

    A refresh first atomically commits a version containing its changes and their end offsets. That
    version is then applied idempotently to both tables, updating only the affected partitions, so a
    failure at any point cannot cause double counting.
    """

    def __init__(self, log: EventLog, folder: str, group: str):
        self.log = log
        self.group = group
        folder = log.within(folder)
        self.versions = VersionedTables(log.spark, folder)
        self.sums = RunningTotalsTable(log.spark, f"{folder}/sums", ["customer_id"])
        self.events = UpsertTable(log.spark, f"{folder}/events", ["event_id"])

    def exists(self) -> bool:
        return bool(self.versions.numbers())

    def build(self, committed_offsets: Offsets) -> None:
        """Write the initial version of the rollup from the records before `committed_offsets`."""
        events_df = parse_sale_events(
            self.log.read().where(~is_unread(committed_offsets)), ROLLUP_FIELDS
        )
        self._commit(events_df.withColumn("weight", lit(1)), committed_offsets)

    def refresh(self) -> DataFrame:
        """Apply new records since the stored offsets and return the rollup with each row's change type."""
        self._apply_latest()
        committed_offsets = get_group_offsets(
            self.versions.latest("offsets"), self.group
        )
        backlog_df = self.log.read().where(is_unread(committed_offsets))
        incoming_df = materialize(parse_sale_events(backlog_df, ROLLUP_FIELDS))
        existing_df = self.events.read(matching=incoming_df.select("event_id"))
        self._commit(
            _changes(incoming_df, existing_df),
            {**committed_offsets, **dict(end_offsets(backlog_df).collect())},
        )
        new_counts_df = (
            self.versions.latest("changes")
            .where("weight = 1")
            .groupBy("customer_id")
            .count()
        )
        sums_df = lookup(
            self.sums.read(),
            new_counts_df.toDF("customer_id", "new_events"),
            "customer_id",
            nulls_match=True,
        )
        change_type = expr(
            "CASE new_events WHEN 0 THEN 'unchanged' WHEN event_count THEN 'inserted' ELSE 'updated' END"
        )
        return rollup_from_sums(
            sums_df.fillna(0, ["new_events"]),
            "new_events",
            change_type.alias("change_type"),
        )

    def _commit(self, changes_df: DataFrame, offsets: Offsets) -> None:
        self.versions.add(
            changes=changes_df,
            offsets=build_offsets_table(self.log.spark, self.group, offsets),
        )
        self._apply_latest()

    def _apply_latest(self) -> None:
        version = self.versions.numbers()[-1]
        changes_df = self.versions.latest("changes")

        def update_sums() -> None:
            self.sums.add(
                changes_df.groupBy("customer_id").agg(*rollup_sums(col("weight"))),
                version,
            )
            self.sums.compact()

        def upsert_events() -> None:
            self.events.upsert(
                changes_df.where("weight = 1 AND event_id IS NOT NULL").drop("weight"),
                version,
            )
            self.events.compact()

        run_concurrently(self.log.spark, update_sums, upsert_events)


def _changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or superseding events with `weight` 1, and the existing events they supersede with -1."""
    lookup_df = existing_df.select(
        "event_id", struct(*existing_df.columns, lit(-1).alias("weight")).alias("rival")
    )
    precedes_existing = struct(*POSITION_COLUMNS) < struct(
        *(f"rival.{name}" for name in POSITION_COLUMNS)
    )
    accepted_df = lookup(
        incoming_df, materialize_join_side(lookup_df), "event_id"
    ).where(isnull("rival") | precedes_existing)
    change_pair = array(struct(*incoming_df.columns, lit(1).alias("weight")), "rival")
    return accepted_df.select(inline(change_pair)).where("weight IS NOT NULL")
