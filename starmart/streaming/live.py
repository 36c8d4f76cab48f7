"""Merge-on-read keyed tables, which a stream can upsert into without a full rewrite on every batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.sources.store import RELEASE, DraftRelease, StoredTables, TableStore

_SETTLE_AFTER_BATCHES = 32


@dataclass(frozen=True)
class LiveTable:
    """A base table `name` plus a change log `<name>_changes` that holds every batch since the last compaction.

    A batch must contain all rows for each `key` value it includes. Keys are compared null-safely.
    """

    name: str
    key: tuple[str, ...]

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def current(self, tables: StoredTables) -> DataFrame:
        """Return each key's rows from the latest batch that contained that key."""
        if self.changes not in tables:
            return tables[self.name]
        df = tables.table(self.changes)
        key = F.struct(*self.key).alias("_key")
        latest_releases = df.groupBy(key).agg(F.max(RELEASE).alias("_newest"))
        if self.name in tables:
            df = df.unionByName(tables[self.name].withColumn(RELEASE, F.lit(0)))
        joined = lookup(df.select("*", key), latest_releases, "_key", "left")
        return joined.filter(f"({RELEASE} < _newest) IS NOT TRUE").drop(
            "_key", "_newest", RELEASE
        )

    def record(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        """Upsert a batch idempotently, first compacting the change log if it has reached the batch limit."""
        if (
            self.changes in draft
            and len(draft.layouts[self.changes].folders) >= _SETTLE_AFTER_BATCHES
        ):
            draft.replace(self.name, self.current(draft))
            draft.replace(
                self.changes, batch_df.withColumn(RELEASE, F.lit(draft.release))
            )
        else:
            draft.append(self.changes, batch_df)

    def settle(self, store: TableStore) -> DataFrame:
        """Compact the change log into the base table, publish and return it. No stream may be writing to the store."""
        if self.changes in store:
            draft = store.draft()
            draft.replace(self.name, self.current(draft))
            draft.empty(self.changes)
            draft.publish()
        return store[self.name]
