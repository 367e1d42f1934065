"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes readers to a missing or partially written table, and retrying
an append duplicates rows. Each write therefore goes to a new directory, a *layer*, and is committed
by publishing a small version file that lists the table's layers. Spark reads and writes all row
data. A table supports one writer at a time; a concurrent writer fails when it tries to commit.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import chain, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StructType

from feedpulse.functions.columns import null_safe_join_condition
from feedpulse.functions.times import day_number
from feedpulse.session import using_defaults
from feedpulse.sources.files import Folder

# Layer kinds: appended rows, upserts that supersede earlier rows by key, and file sink output.
ADDED = "added"
CHANGED = "changed"
STREAMED = "streamed"

# Sentinel day partitions: one for null timestamps, one for tombstones that apply to all days.
NO_DAY, _EVERY_DAY = 10_000_000, -10_000_000

# Number of consecutive upsert layers that triggers compaction.
MAX_CHANGE_LAYERS = 8

# How long a superseded version stays readable before its writer may delete it.
RETENTION_SECONDS = 3600

# Unlike legacy INT96, this encoding has statistics that let scans skip pages.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class LoadId(NamedTuple):
    """Idempotency key for a write. Numbers must increase for a given name."""

    name: str
    number: int = 0


class _Layer(NamedTuple):
    stamp: str
    kind: str
    # Active day partitions, or ``None`` if the layer is always read in full.
    days: Sequence[int] | None = None

    @property
    def folder(self) -> str:
        return (
            f"runs/{self.stamp}/rows"
            if self.kind == STREAMED
            else f"data/_layer={self.stamp}"
        )

    @property
    def paths(self) -> list[str]:
        if self.days is None:
            return [self.folder]
        return [f"{self.folder}/_day={day}" for day in self.days]


def _layer_paths(layers: Sequence[_Layer]) -> list[str]:
    return [path for layer in layers for path in layer.paths]


def _layer_days(layers: Sequence[_Layer]) -> set[int]:
    return {day for layer in layers for day in layer.days or ()}


def _prune_layers(
    layers: Sequence[_Layer], predicate: Callable[[int], bool]
) -> list[_Layer]:
    """Prune ``layers`` to the day partitions matching ``predicate``, dropping empty layers."""
    pruned = (
        x if x.days is None else x._replace(days=[*filter(predicate, x.days)])
        for x in layers
    )
    return [layer for layer in pruned if layer.paths]


def _random_id() -> str:
    return uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    layers: Sequence[_Layer] = ()
    loads: dict[str, int] = field(default_factory=dict)
    run: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    by_day: bool = False
    generation: str = ""

    @property
    def file(self) -> str:
        return f"_versions/{self.number:012d}.json"

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def holds(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.name, -1) >= load_id.number
        )

    def plus(self, layers: Sequence[_Layer], load_id: LoadId | None) -> "_Version":
        loads = {**self.loads, load_id.name: load_id.number} if load_id else self.loads
        layers = [layer for layer in layers if layer.paths]
        generation = (
            _random_id()
            if any(layer.kind == CHANGED for layer in layers)
            else self.generation
        )
        return replace(
            self, layers=[*self.layers, *layers], loads=loads, generation=generation
        )

    def next_stamp(self, name: str | None = None) -> str:
        """Return a new layer ID that sorts after all earlier layer IDs."""
        return f"{self.number + 1:012d}-{name or _random_id()}"


class StoredTable:
    """A Parquet table at ``location`` with snapshot isolation for readers.

    ``key`` and ``partition_by`` apply when the table is created or replaced, and are saved in its
    metadata. Files are sorted by key so that key filters can skip most pages.

    With ``day_of``, rows are partitioned by that timestamp's UTC epoch day. Day partitions are
    read, compacted and replaced independently, and upserts only match rows in the same day.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        day_of: Column | str | None = None,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._day_of = day_of
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._retention_seconds = retention_seconds
        self._made: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def exists(self) -> bool:
        return self._current().number > 0

    def holds(self, load_id: LoadId) -> bool:
        """Return whether ``load_id`` has already been committed."""
        return self._current().holds(load_id)

    def generation(self) -> str:
        """Return an ID that changes when data is reset or rewritten, but not on append."""
        return self._current().generation

    def version(self) -> int:
        """Return the version number, which increases with every commit."""
        return self._current().number

    def days(self) -> list[int]:
        """Return the day partitions written by loads, in ascending order."""
        return sorted(_layer_days(self._current().layers) - {_EVERY_DAY})

    def days_of(self, rows: DataFrame) -> set[int]:
        """Return the day partitions that ``rows`` would be written to."""
        return {
            day for (day,) in self.filed(rows)[0].select("_day").distinct().collect()
        }

    def filed(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``rows``, with ``_day`` added if applicable, and all partition column names."""
        if self._day_of is None:
            return rows, self.partition_by
        day_col = coalesce(day_number(self._day_of), lit(NO_DAY)).cast("int")
        return rows.withColumn("_day", day_col), [*self.partition_by, "_day"]

    def notes(self) -> dict:
        """Return the custom metadata stored by ``replace``, ``replace_days`` or ``begin``."""
        return self._current().notes

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result.

        If the table is partitioned by day, ``days`` prunes the scan to those partitions.
        """
        version = self._existing()
        if days is None or not version.by_day:
            rows = self._newest_rows(version, version.layers)
        else:
            layers = _prune_layers(
                version.layers, lambda day: day in days or day == _EVERY_DAY
            )
            day_col = col("_day")
            is_range = isinstance(days, range)
            day_filter = (
                day_col.between(days.start, days.stop - 1)
                if is_range
                else day_col.isin(list(days))
            )
            rows = self._newest_rows(version, layers).filter(day_filter)
        return rows.filter(col("_removed").isNull()).select(*version.struct.names)

    def read_stream(
        self,
        options: Mapping[str, str] | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table as a stream, including later appends within the current generation.

        With ``days``, the stream only includes rows that loads have already written to those days.
        """
        version = self._existing()
        self._folder.make("data")
        if days is None:
            append_glob = _Layer(f"*-{version.generation}-*", ADDED)
            layers = [
                x for x in version.layers if f"-{version.generation}-" not in x.stamp
            ]
            layers.append(append_glob)
        else:
            layers = _prune_layers(version.layers, days.__contains__) or [
                _Layer("none", ADDED)
            ]
        rows = self._scan(version, layers, stream_options=options or {})
        rows = self._drop_superseded(rows, version, version.layers)
        return rows.filter(col("_removed").isNull()).select(*version.struct.names)

    def replace(
        self, rows: DataFrame, load_id: LoadId | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the table with ``rows`` and reset its load history."""
        old = self._current()
        new = self._blank(rows.schema)
        is_current_run = load_id is not None and load_id.name == old.run.get("name")
        new = replace(
            new,
            layers=[self._write(rows, new, _Layer(old.next_stamp(), ADDED))],
            loads=dict([load_id]) if load_id else {},
            run=old.run if is_current_run else {},
            notes=notes or {},
        )
        self._publish(old, new)

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``rows`` without modifying existing data.

        Active streams see the rows once the staging directory is moved into place. Its final name
        is derived from ``load_id``, so a retry after the move reuses it instead of duplicating it.
        """
        version = self._fitting(rows)
        if version.holds(load_id):
            return
        write_id = (
            uuid.uuid5(uuid.NAMESPACE_OID, repr(load_id)).hex
            if load_id
            else _random_id()
        )
        name = f"{version.generation}-{write_id}"
        if existing_dir := self._folder.last_match(f"data/_layer=*-{name}"):
            new_layer = self._with_days(
                version, _Layer(existing_dir.removeprefix("_layer="), ADDED)
            )
        else:
            staged_layer = self._write(
                rows, version, _Layer(version.next_stamp(), ADDED)
            )
            new_layer = staged_layer._replace(stamp=version.next_stamp(name))
            self._folder.rename(staged_layer.folder, new_layer.folder)
            self._made ^= {*staged_layer.paths, *new_layer.paths}
        self._publish(version, version.plus([new_layer], load_id))

    def replace_groups(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Replace all rows matching ``keys`` with ``rows``, across all day partitions.

        ``keys`` defaults to the keys in ``rows``. Intended for keys with many rows each: tombstones
        are stored separately from the data, so Spark sees their small size and can drop superseded
        rows with a broadcast join instead of a shuffle.
        """
        version = self._fitting(rows, needs_key=True)
        if not version.holds(load_id):
            stamp = version.next_stamp()
            data_layer = self._write(rows, version, _Layer(f"{stamp}-rows", ADDED))
            keys = self._scan(version, [data_layer]) if keys is None else keys
            tombstones_df = (
                keys.select(*version.key).distinct().withColumn("_removed", lit(True))
            )
            if version.by_day:
                tombstones_df = tombstones_df.withColumn("_day", lit(_EVERY_DAY))
            tombstone_layer = self._write(
                tombstones_df, version, _Layer(stamp, CHANGED)
            )
            self._publish(version, version.plus([tombstone_layer, data_layer], load_id))

    def replace_days(
        self,
        days: Collection[int],
        rows: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Drop the ``days`` partitions, write ``rows`` if given, and merge ``notes`` atomically."""
        old = self._existing() if rows is None else self._fitting(rows)
        if not old.by_day or any(layer.days is None for layer in old.layers):
            raise ValueError(
                f"the days of {self.location} cannot be replaced one by one"
            )
        layers = _prune_layers(old.layers, lambda day: day not in days)
        if rows is not None:
            layers.append(self._write(rows, old, _Layer(old.next_stamp(), ADDED)))
        notes = old.notes | (notes or {})
        self._publish(
            old, replace(old, layers=layers, notes=notes, generation=_random_id())
        )

    def upsert(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        removed: Column | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key. Matching is null-safe.

        Rows where ``removed`` is true are treated as deletes. Only the given rows are written, so
        the cost scales with the size of the change rather than the table.
        """
        version = self._fitting(rows, needs_key=True)
        if version.holds(load_id):
            return
        if removed is not None:
            rows = rows.withColumn("_removed", when(removed, True))
            if not version.layers:
                rows = rows.filter(isnull("_removed"))
        kind = CHANGED if version.layers else ADDED
        new_layer = self._write(rows, version, _Layer(version.next_stamp(), kind))
        self._publish(version, version.plus([new_layer], load_id))
        self._fold_piled_up_changes()

    def compact(self) -> None:
        """Rewrite the table as a single layer, dropping superseded and deleted rows.

        Runs that wrote through the file sink cannot resume after compaction; other runs can.
        """
        version = self._existing()
        self._fold(version, 0, _layer_days(version.layers))

    def begin(
        self,
        run: str,
        schema: StructType,
        notes: dict | None = None,
        file_sink: bool = False,
    ) -> None:
        """Register a streaming run as the table's owner.

        The current owner resumes; any other run starts with an empty table and a new run
        directory. ``notes`` are parameters that must match on resume. With ``file_sink``, the
        table reads the output of Spark's file sink from ``rows`` in that directory.
        """
        old, notes = self._current(), notes or {}
        if old.run.get("name") == run:
            if not notes.items() <= old.notes.items():
                raise ValueError(
                    f"run {run!r} began with {old.notes}, not with {notes}"
                )
            if file_sink and all(layer.kind != STREAMED for layer in old.layers):
                raise ValueError(
                    f"run {run!r} cannot go on: its files have been compacted away"
                )
            return
        owner = {"name": run, "stamp": old.next_stamp()}
        layers = [_Layer(owner["stamp"], STREAMED)] if file_sink else []
        for layer in layers:
            # Create the metadata directory up front so readers ignore uncommitted sink files.
            self._folder.make(f"{layer.folder}/_spark_metadata")
        self._publish(
            old, replace(self._blank(schema), layers=layers, run=owner, notes=notes)
        )

    def run_folder(self) -> Folder:
        """Return the current run's private directory. Checkpoints there always match the data."""
        return self._folder.child(f"runs/{self._existing().run['stamp']}")

    def leftovers(self) -> list[str]:
        """List orphaned directories from earlier versions, runs and failed writes."""
        version = self._existing()
        run_dir = f"runs/{version.run.get('stamp')}"
        active_paths = {
            run_dir,
            *(layer.folder for layer in version.layers),
            *_layer_paths(version.layers),
        }
        day_globs = [f"{layer.folder}/_day=*" for layer in version.layers if layer.days]
        all_paths = chain(
            *map(
                self._folder.matches,
                ("data/*", "runs/*", f"{run_dir}/rows", *day_globs),
            )
        )
        return [
            f"{self.location}/{path}" for path in all_paths if path not in active_paths
        ]

    def _current(self) -> _Version:
        filename = self._folder.last_match("_versions/*.json")
        if filename is None:
            return _Version()
        metadata = json.loads(self._folder.read_text(f"_versions/{filename}"))
        return _Version(
            **{**metadata, "layers": [_Layer(*layer) for layer in metadata["layers"]]}
        )

    def _existing(self) -> _Version:
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        return version

    def _blank(self, schema: StructType) -> _Version:
        empty_version = _Version(
            0, schema.toNullable().jsonValue(), self.key, self.partition_by
        )
        return replace(
            empty_version, by_day=self._day_of is not None, generation=_random_id()
        )

    def _scan(
        self,
        version: _Version,
        layers: Sequence[_Layer],
        stream_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read all rows in ``layers``, including the layer ID and tombstone columns."""

        def create_reader(schema: StructType):
            if stream_options is None:
                return self.spark.read.schema(schema)
            return self.spark.readStream.schema(schema).options(**stream_options)

        row_schema = version.struct.add("_removed", "boolean")
        scan_schema = StructType(list(row_schema)).add("_layer", "string")
        if version.by_day:
            row_schema, scan_schema = (
                schema.add("_day", "integer") for schema in (row_schema, scan_schema)
            )
        dfs = [
            create_reader(row_schema)
            .parquet(f"{self.location}/{layer.folder}")
            .withColumn("_layer", lit(layer.stamp))
            for layer in layers
            if layer.kind == STREAMED
        ]
        if paths := _layer_paths([layer for layer in layers if layer.kind != STREAMED]):
            if stream_options is not None:
                # Streaming reads accept only one path, so combine the paths into a glob.
                paths = ["{" + ",".join(paths) + "}"]
            reader = create_reader(scan_schema).option(
                "basePath", f"{self.location}/data"
            )
            dfs.append(reader.parquet(*(f"{self.location}/{path}" for path in paths)))
        if not dfs:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in scan_schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        return reduce(DataFrame.unionByName, dfs)

    def _newest_rows(self, version: _Version, layers: Sequence[_Layer]) -> DataFrame:
        """Return rows not superseded by a later layer. Unchanged day partitions skip the join."""
        changed_days = _layer_days([layer for layer in layers if layer.kind == CHANGED])
        if (
            not changed_days
            or _EVERY_DAY in changed_days
            or any(layer.days is None for layer in layers)
        ):
            return self._drop_superseded(self._scan(version, layers), version, layers)
        changed_df = self._scan(
            version, _prune_layers(layers, changed_days.__contains__)
        )
        unchanged_df = self._scan(
            version, _prune_layers(layers, lambda day: day not in changed_days)
        )
        return self._drop_superseded(changed_df, version, layers).unionByName(
            unchanged_df
        )

    def _drop_superseded(
        self, rows: DataFrame, version: _Version, layers: Sequence[_Layer]
    ) -> DataFrame:
        change_layers = [layer for layer in layers if layer.kind == CHANGED]
        if not change_layers:
            return rows
        join_on_day = version.by_day and _EVERY_DAY not in _layer_days(change_layers)
        join_keys = [*version.key, "_day"] if join_on_day else version.key
        changes = self._scan(version, change_layers).groupBy(*join_keys)
        changes = changes.agg(F.max("_layer").alias("_changed_in"))
        is_superseded = null_safe_join_condition(rows, changes, join_keys) & (
            col("_layer") < col("_changed_in")
        )
        return rows.join(changes, is_superseded, "left_anti")

    def _fitting(self, rows: DataFrame, needs_key: bool = False) -> _Version:
        """Validate the schema and any required key; return the current or empty initial version."""
        version = self._current()
        if version.number == 0:
            version = self._blank(rows.schema)
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in version.struct
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.location} holds {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        if needs_key and not version.key:
            raise ValueError(f"{self.location} has no key to replace rows by")
        return version

    def _fold_piled_up_changes(self) -> None:
        """Compact the trailing upsert layers once there are ``MAX_CHANGE_LAYERS`` of them.

        Base data for the affected days is also rewritten if the upserts are at least half its size.
        """
        version = self._current()
        change_layers = list(
            takewhile(lambda layer: layer.kind == CHANGED, reversed(version.layers))
        )
        if len(change_layers) >= MAX_CHANGE_LAYERS:
            base_layers = version.layers[: -len(change_layers)]
            days = _layer_days(change_layers)
            rewrite_base = 2 * self._size(change_layers) >= self._size(
                _prune_layers(base_layers, days.__contains__)
            )
            self._fold(version, 0 if rewrite_base else len(base_layers), days)

    def _fold(self, version: _Version, start_index: int, days: set[int]) -> None:
        """Compact layers from ``start_index`` onward, limited to ``days`` if partitioned by day."""
        base_layers = version.layers[:start_index]
        input_layers = version.layers[start_index:]
        rows = self._newest_rows(
            version, _prune_layers(input_layers, days.__contains__)
        ).drop("_layer")
        if start_index == 0:
            rows = rows.filter(col("_removed").isNull())
        kind = CHANGED if start_index else ADDED
        compacted_layer = self._write(rows, version, _Layer(version.next_stamp(), kind))
        remaining_layers = _prune_layers(
            [layer for layer in input_layers if layer.days], lambda day: day not in days
        )
        layers = [*base_layers, *remaining_layers, compacted_layer]
        self._publish(version, replace(version, layers=layers, generation=_random_id()))

    def _size(self, layers: Sequence[_Layer]) -> int:
        return sum(map(self._folder.size, _layer_paths(layers)))

    def _write(self, rows: DataFrame, version: _Version, layer: _Layer) -> _Layer:
        partition_cols = list(version.partition_by)
        if version.by_day:
            if "_day" not in rows.columns and self._day_of is None:
                raise ValueError(
                    f"{self.location} is laid out by day; say by which time"
                )
            rows = rows if "_day" in rows.columns else self.filed(rows)[0]
            # Rebalance to avoid small files; otherwise every task would write one file per day.
            rows = rows.hint("rebalance", "_day")
            partition_cols = [*partition_cols, "_day"]
        if version.key:
            rows = rows.sortWithinPartitions(*partition_cols, *version.key)
        with using_defaults(rows.sparkSession, PARQUET_DEFAULTS):
            rows.write.parquet(
                f"{self.location}/{layer.folder}", partitionBy=partition_cols
            )
        layer = self._with_days(version, layer)
        self._made.update(layer.paths)
        return layer

    def _with_days(self, version: _Version, layer: _Layer) -> _Layer:
        if not version.by_day:
            return layer
        day_paths = self._folder.matches(f"{layer.folder}/_day=*")
        return layer._replace(
            days=sorted(int(path.rpartition("=")[2]) for path in day_paths)
        )

    def _publish(self, old: _Version, new: _Version) -> None:
        if self._current().number != old.number:
            raise FileExistsError(f"{self.location} was changed by another writer")
        new = replace(new, number=old.number + 1)
        self._folder.publish_text(new.file, json.dumps(asdict(new)))
        self._made.add(new.file)
        self._expire(
            {old.file, *_layer_paths(old.layers)} - set(_layer_paths(new.layers))
        )

    def _expire(self, superseded_paths: set[str]) -> None:
        """Delete paths past retention, but only those this instance wrote and later superseded."""
        now = time.monotonic()
        self._superseded.extend((now, path) for path in superseded_paths & self._made)
        self._made -= superseded_paths
        while (
            self._superseded and now - self._superseded[0][0] >= self._retention_seconds
        ):
            self._folder.remove(self._superseded.popleft()[1])
