"""Atomic publishing of multiple Parquet tables.

Overwriting a Parquet folder is not atomic, and Spark cannot overwrite one that the same job reads. Every write
therefore goes to a new folder, and a numbered release manifest records the location of each table or partition:

    <root>/_releases/0000000002.json            release manifest; the highest number is the published state
    <root>/_drafts/<release>-<run id>/          journal of the tables that a restartable run has completed
    <root>/_databases/<name>                    a catalog database that is synced on every release
    <root>/<table>/version=<id>/refused=false/  Parquet files or partitions; `refused=true` holds quarantined rows

Reading a table is always a plain Parquet scan, which Spark can prune; updating rows overwrites their partitions.
Readers get snapshot isolation: they see one release or the next, never a mix. Output of a failed run is not referenced
by any release and is never read. Nothing is deleted here, so a running report keeps its files; `unused_folders` lists
what a retention job may remove. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import create_literal_df
from starmart.operators.screening import REASON_COLUMN
from starmart.parallel import run_concurrently
from starmart.sources import metastore
from starmart.sources.files import Folder
from starmart.sources.layouts import PartitionSpec, TableLayout
from starmart.sources.scratch import new_scratch_path

QUARANTINE_PREFIX = "quarantine_"
# A DataFrame written with one of these columns is partitioned by it. Only `table` and the catalog expose them.
YEAR, RELEASE = "order_year", "added_in_release"

_WRITE_OPTIONS = {
    # The release manifest marks a folder as complete, so a _SUCCESS file would only cost another write.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Every version of a table stays on disk, and Snappy compresses key and amount columns poorly.
    "compression": "zstd",
}


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected from `table`."""
    return QUARANTINE_PREFIX + table


class StoredTables(Mapping[str, DataFrame]):
    """Mapping of table name to DataFrame for one release, published or draft."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        layouts: Mapping[str, TableLayout],
        release: int,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.layouts = dict(layouts)
        self.release = release

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.layouts:
            raise KeyError(f"{self.folder.path} has no table {name}")
        return self._read(self.layouts[name], YEAR, RELEASE)

    def __contains__(self, name: object) -> bool:
        return name in self.layouts

    def __iter__(self) -> Iterator[str]:
        return iter(self.layouts)

    def __len__(self) -> int:
        return len(self.layouts)

    def table(self, name: str) -> DataFrame:
        """Read a table, including all its partition columns."""
        return self._read(self.layouts[name])

    def of_year(self, name: str, year: int) -> DataFrame:
        """Read one year of a table that is partitioned by `YEAR`."""
        return self.table(name).filter(F.col(YEAR) == year).drop(YEAR)

    def last_serial(self, name: str) -> int:
        """Return the high-water mark of the table's serial column, or 0. Reads metadata only."""
        return self.layouts[name].last_serial

    def _read(self, layout: TableLayout, *hidden_columns: str) -> DataFrame:
        types = {
            column: data_type
            for column, data_type in layout.types.items()
            if column not in hidden_columns
        }
        paths = [f"{self.folder.path}/{folder}" for folder in layout.folders.values()]
        if not paths:
            return create_literal_df(self.spark, types, [])
        if layout.arrangement.buckets:
            return metastore.read_bucketed(self.spark, self.folder, layout).selectExpr(
                *types
            )
        if not layout.arrangement.partition_by:
            return self.spark.read.schema(layout.schema).parquet(*paths)
        reader = self.spark.read.schema(layout.schema).option(
            "basePath", paths[0].rpartition("/version=")[0]
        )
        return reader.parquet(*paths).selectExpr(*types)


class TableStore(StoredTables):
    """The published tables under `root`, keyed by name, as of the latest release when the store was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, Folder(spark, root), {}, release=0)
        if releases := self.folder.list("_releases"):
            manifest = json.loads(self.folder.read_text(f"_releases/{releases[-1]}"))
            self.layouts = {
                name: TableLayout.from_dict(layout) for name, layout in manifest.items()
            }
            self.release = int(releases[-1].removesuffix(".json"))

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def draft(
        self, *, rebuild: bool = False, run_id: str | None = None
    ) -> DraftRelease:
        """Start the next release from the published tables, or from scratch if `rebuild` is set.

        A draft with a `run_id` journals each table as it completes. If the run stops before publishing, a new
        draft with the same id recovers those tables instead of rewriting them. A run on different input must
        therefore use a different id.
        """
        return DraftRelease(self, {} if rebuild else self.layouts, run_id)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or overwrite `tables` in one release, keeping all others. They may read the tables they replace."""
        draft = self.draft()
        draft.replace_all(tables)
        draft.publish()

    def require(self, name: str) -> None:
        """Raise `LookupError` if no load has published the table `name`, so that an update job fails fast."""
        if name not in self:
            raise LookupError(
                f"{self.folder.path} has no {name} to update; run a load first"
            )

    def create_views(self, prefix: str = "") -> None:
        """Register the tables as temporary views for `spark.sql` in this session."""
        for name in self:
            self.table(name).createOrReplaceTempView(prefix + name)

    def register(
        self, database: str, only: Sequence[str] = (), analyzed: bool = False
    ) -> None:
        """Register the tables in a catalog `database`, e.g. as `dw.fato_vendas`, and sync them after every release.

        `only` limits registration to the named tables and their quarantine tables. If `analyzed` is set, every release
        also recomputes statistics for the tables it changed, which scans them. Both options are fixed by the first
        call for a database. Catalog entries are replaced one at a time, so a reader that needs a consistent snapshot
        across tables should open the store instead.
        """
        if not self.folder.exists(f"_databases/{database}"):
            self._enter(self.layouts, database, only, analyzed)
            self.folder.create_text(
                f"_databases/{database}",
                json.dumps({"only": list(only), "analyzed": analyzed}),
            )
        self._update_catalog(self.layouts)

    def unused_folders(self) -> list[str]:
        """List the table folders that this release does not reference: older versions and unpublished output."""
        used = {
            "/".join(name.split("/")[:2])
            for layout in self.layouts.values()
            for name in layout.folders.values()
        }
        tables = sorted({name.removeprefix(QUARANTINE_PREFIX) for name in self})
        version_paths = (
            f"{table}/{name}" for table in tables for name in self.folder.list(table)
        )
        return [
            f"{self.folder.path}/{name}" for name in version_paths if name not in used
        ]

    def _advance(self, layouts: Mapping[str, TableLayout], release: int) -> None:
        manifest = {name: asdict(layout) for name, layout in sorted(layouts.items())}
        self.folder.create_text(
            f"_releases/{release:010d}.json", json.dumps(manifest, indent=1)
        )
        previous_layouts, self.layouts, self.release = (
            self.layouts,
            dict(layouts),
            release,
        )
        self._update_catalog(dict.fromkeys(previous_layouts) | self.layouts)

    def _update_catalog(self, layouts: Mapping[str, TableLayout | None]) -> None:
        for database in self.folder.list("_databases"):
            self._enter(
                layouts,
                database,
                **json.loads(self.folder.read_text(f"_databases/{database}")),
            )

    def _enter(
        self,
        layouts: Mapping[str, TableLayout | None],
        database: str,
        only: Sequence[str],
        analyzed: bool,
    ) -> None:
        selected = {
            name: x
            for name, x in layouts.items()
            if not only or name.removeprefix(QUARANTINE_PREFIX) in only
        }
        metastore.publish(self.spark, database, self.folder, selected)
        if analyzed:
            metastore.analyze(self.spark, database, filter(selected.get, selected))


class DraftRelease(StoredTables):
    """The pending next release of the `published` store. It writes each table at most once and reads its own writes."""

    def __init__(
        self, store: TableStore, layouts: Mapping[str, TableLayout], run_id: str | None
    ) -> None:
        super().__init__(store.spark, store.folder, layouts, store.release + 1)
        self.published = store
        self._inherited = {
            folder for layout in layouts.values() for folder in layout.folders.values()
        }
        self._journal = f"_drafts/{self.release:010d}-{run_id}" if run_id else None
        self._taken_over = self._read_journal()
        self._written: set[str] = set()
        self.layouts.update(self._taken_over)

    @property
    def finished(self) -> set[str]:
        """Names of the tables that this run has written, including those recovered after a restart."""
        return {*self._taken_over, *self._written}

    def replace(
        self, name: str, df: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> None:
        """Overwrite the whole table with `df`."""
        self._change(
            name, lambda: self._filled(name, _empty_layout(df, partition_spec), df)
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def replace_screened(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str],
        partition_spec: PartitionSpec | None = None,
        serial: str | None = None,
    ) -> None:
        """Overwrite a table and its quarantine table in a single pass over `df`.

        Rows without a rejection reason go to the table, projected to `columns`. The rest are quarantined. The maximum
        of the `serial` column is recorded as the table's `last_serial`.
        """
        if {name, quarantine_table_name(name)} <= self._taken_over.keys():
            return
        full_layout = _empty_layout(df, partition_spec)
        version_path = _new_version_path(name)
        df, get_max_serial = _observe_max_serial(
            df.withColumn("refused", F.isnotnull(REASON_COLUMN)), serial
        )
        partition_columns = full_layout.arrangement.partition_by
        self._write(
            df,
            version_path,
            replace(
                full_layout.arrangement, partition_by=("refused", *partition_columns)
            ),
        )
        output_types = {
            column: full_layout.types[column]
            for column in (*columns, *partition_columns)
        }
        self._change(
            quarantine_table_name(name),
            lambda: self._with_folders(full_layout, f"{version_path}/refused=true"),
        )
        valid_layout = replace(
            full_layout, types=output_types, last_serial=get_max_serial()
        )
        self._change(
            name,
            lambda: self._with_folders(valid_layout, f"{version_path}/refused=false"),
        )

    def exchange(
        self,
        name: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None = None,
        serial: str | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df`. `partition_spec` applies only to a new table."""
        layout = self.layouts.get(name) or _empty_layout(df, partition_spec)
        if layout.types != dict(df.dtypes) or not layout.arrangement.partition_by:
            raise ValueError(
                f"{name} has the columns {layout.types}, and takes no partitions of {dict(df.dtypes)}"
            )
        self._change(name, lambda: self._filled(name, layout, df, serial))

    def replace_year(self, name: str, df: DataFrame, year: int) -> None:
        """Overwrite the partition for `year`, even if `df` is empty."""
        layout = self.layouts.get(name) or _empty_layout(df)
        other_years = {
            partition: folder
            for partition, folder in layout.folders.items()
            if partition != f"{YEAR}={year}"
        }
        self._change(
            name, lambda: self._filled(name, replace(layout, folders=other_years), df)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` as a new partition. A missing table is created; an unpartitioned one is partitioned once."""
        new_df = df.withColumn(RELEASE, F.lit(self.release))
        layout = self.layouts.get(name)
        if (
            layout
            and not layout.arrangement.partition_by
            and layout.types == dict(df.dtypes)
        ):
            self.replace(
                name, self[name].withColumn(RELEASE, F.lit(0)).unionByName(new_df)
            )
            self._inherited.add(self.layouts[name].folders.get(f"{RELEASE}=0"))
        else:
            self.exchange(name, new_df)

    def empty(self, name: str) -> None:
        """Truncate the table, keeping its schema."""
        self._change(name, lambda: replace(self.layouts[name], folders={}))

    def added(self, name: str) -> DataFrame:
        """Return the rows that this draft wrote to the table."""
        layout = self.layouts[name]
        new_folders = {
            partition: folder
            for partition, folder in layout.folders.items()
            if folder not in self._inherited
        }
        return self._read(replace(layout, folders=new_folders), YEAR, RELEASE)

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another writer has published since the draft was started."""
        self.published._advance(self.layouts, self.release)

    def _change(self, name: str, write: Callable[[], TableLayout]) -> None:
        if name in self._written:
            raise ValueError(f"This draft has already changed {name}")
        if name in self._taken_over:
            return
        self.layouts[name] = write()
        if self._journal:
            self.folder.create_text(
                f"{self._journal}/{name}", json.dumps(asdict(self.layouts[name]))
            )
        self._written.add(name)

    def _read_journal(self) -> dict[str, TableLayout]:
        names = self.folder.list(self._journal) if self._journal else []
        entries = {
            name: self.folder.read_text(f"{self._journal}/{name}") for name in names
        }
        return {
            name: TableLayout.from_dict(json.loads(entry))
            for name, entry in entries.items()
        }

    def _filled(
        self, name: str, layout: TableLayout, df: DataFrame, serial: str | None = None
    ) -> TableLayout:
        folder = f"{_new_version_path(name)}/refused={str(name.startswith(QUARANTINE_PREFIX)).lower()}"
        df, get_max_serial = _observe_max_serial(df, serial)
        self._write(df, folder, layout.arrangement)
        return self._with_folders(
            replace(layout, last_serial=max(layout.last_serial, get_max_serial())),
            folder,
        )

    def _write(self, df: DataFrame, folder: str, partition_spec: PartitionSpec) -> None:
        writer = df.write.options(**_WRITE_OPTIONS).partitionBy(
            *partition_spec.partition_by
        )
        key = partition_spec.bucket_by
        if partition_spec.buckets:
            bloom_options = {
                f"parquet.bloom.filter.enabled#{key}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
            }
            writer = (
                writer.options(**bloom_options)
                .bucketBy(partition_spec.buckets, key)
                .sortBy(key)
            )
            metastore.write_bucketed(self.spark, writer, self.folder.address(folder))
        else:
            writer.parquet(f"{self.folder.path}/{folder}")

    def _with_folders(self, layout: TableLayout, output_path: str) -> TableLayout:
        folders = [output_path] if self.folder.exists(output_path) else []
        for _ in layout.arrangement.partition_by:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in self.folder.list(parent)
            ]
        return replace(
            layout,
            folders=layout.folders
            | {folder[len(output_path) + 1 :]: folder for folder in folders},
        )


def _empty_layout(
    df: DataFrame, partition_spec: PartitionSpec | None = None
) -> TableLayout:
    types = dict(df.dtypes)
    return TableLayout(
        types,
        partition_spec
        or PartitionSpec(tuple(name for name in (YEAR, RELEASE) if name in types)),
        {},
    )


def _new_version_path(name: str) -> str:
    return f"{name.removeprefix(QUARANTINE_PREFIX)}/version=v{uuid.uuid4().hex}"


def _observe_max_serial(
    df: DataFrame, serial: str | None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that returns its maximum `serial` once it has been written."""
    if serial is None:
        return df, lambda: 0
    observation = Observation()
    return (
        df.observe(observation, F.max(serial).alias("highest")),
        lambda: observation.get["highest"] or 0,
    )
