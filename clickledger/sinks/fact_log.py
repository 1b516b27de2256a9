"""A log of running hourly totals, compacted so that reads stay fast as it grows.

Each batch appends new versions of only the keys it updated. Compaction merges the batches into
date partitions, so readers scan only those partitions and the batches written since.
"""

import json
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, xxhash64

from clickledger.operators.dimensions import backfill_missing_companies
from clickledger.operators.hourly import (
    STREAM_SOURCE,
    merge_hourly_aggregates,
    fact_rows,
    hour_key_text,
)
from clickledger.operators.keyed import join_lookup
from clickledger.operators.versions import current_rows
from clickledger.schema import FACT_LOG, HOUR_KEY, ADDITIVE_METRICS, to_ddl, empty_frame
from clickledger.session import cached, materialize
from clickledger.sinks.batch_log import BatchLog
from clickledger.sinks.dated_table import collect_distinct_dates, date_partition_filter
from clickledger.sources.files import Draft, Location

LOG_FIELDS = FACT_LOG | ADDITIVE_METRICS

# Ten minutes of batches at the default trigger interval.
BATCHES_PER_COMPACTION = 60


class CompactionManifest(NamedTuple):
    """Tracks each run's last compacted batch and the generation that stores each date partition."""

    generation: int
    last_batches: dict[str, int]
    holders: dict[str, int]


def _date_partition_dir(day: date | None) -> str:
    return f"dates={day or '__HIVE_DEFAULT_PARTITION__'}"


def _number(dir_name: str) -> int:
    return int(dir_name.partition("=")[2])


def _glob_greater_than(number: int) -> str:
    """Build a glob matching integers above `number`, to avoid fetching compacted batch names."""
    digits = str(number) if number >= 0 else ""
    same_length_patterns = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * len(digits[index + 1 :])}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join([*same_length_patterns, "?" * len(digits) + "?*"]) + "}"


class FactLog(BatchLog):
    """A `BatchLog` of fact rows, with compacted partitions under `_folded/generation=N/dates=D`.

    A generation contains only the partitions it rewrote. It is committed with its manifest in one
    atomic rename, so interrupted or repeated compaction cannot lose or duplicate rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LOG_FIELDS)
        self.spark = spark
        self._generations = self.location / "_folded"
        self._written: dict[int, Draft] = {}
        self._outdated: list[tuple[int, str]] = []

    def read(self, dates: list[date | None] | None = None) -> DataFrame:
        """Read all rows, or only those for the given dates, including `run_id` and `batch_id`."""
        manifest = self._folded()
        partitions = (
            manifest.holders.keys()
            if dates is None
            else set(map(_date_partition_dir, dates))
        )
        dirs = [
            self._generation(gen) / name
            for name, gen in manifest.holders.items()
            if name in partitions
        ]
        uncompacted = self._read(
            self.location, [self._folder(*key) for key in self._unfolded(manifest)]
        )
        uncompacted = (
            uncompacted
            if dates is None
            else uncompacted.filter(date_partition_filter(dates))
        )
        return self._read(self._generations, dirs).union(uncompacted)

    def add(
        self, batch_totals: DataFrame, jobs: DataFrame, run_id: int, batch_id: int
    ) -> int:
        """Append this run's updated totals for the keys in a batch, and return the key count."""

        def append_totals(totals: DataFrame) -> int:
            # Use a deterministic hash instead of a counter so a retried task produces the same IDs.
            row_id = xxhash64(lit(f"{run_id}-{batch_id}"), hour_key_text())
            facts = fact_rows(totals, jobs, STREAM_SOURCE).withColumn("id", row_id)
            return self.append(facts, run_id, batch_id)

        has_batches = (self.location / f"run_id={run_id}").count("batch_id=*")
        if not has_batches and str(run_id) not in self._folded().last_batches:
            return append_totals(batch_totals)
        with cached(batch_totals):
            hours = batch_totals.select("dates", "hours").distinct().collect()
            hour_filter = col("hours").isin(*{row.hours for row in hours}) | isnull(
                "hours"
            )
            prior_batch_filter = (
                (col("run_id") == run_id) & (col("batch_id") < batch_id) & hour_filter
            )
            existing = self.read(list({row.dates for row in hours})).filter(
                prior_batch_filter
            )
            keys = batch_totals.select(*HOUR_KEY)
            matched = join_lookup(
                existing, keys, HOUR_KEY, "left_semi", nulls_match=True
            )
            return append_totals(
                merge_hourly_aggregates(
                    batch_totals.union(
                        current_rows(matched).select(batch_totals.columns)
                    )
                )
            )

    def compact(self, min_batches: int = 0) -> None:
        """Drop superseded row versions if there are at least `min_batches` uncompacted batches."""
        manifest = self._folded()
        if len(self._unfolded(manifest)) < min_batches:
            return
        dirty_generations = {
            gen
            for gen in set(manifest.holders.values())
            if self._versions_mark(gen).exists()
        }
        dirs = [
            self._generation(gen) / name
            for name, gen in manifest.holders.items()
            if gen in dirty_generations
        ]
        self._fold(
            current_rows,
            collect_distinct_dates(self._read(self._generations, dirs)),
            compacts=True,
        )

    def fill_companies(self, jobs: DataFrame) -> DataFrame:
        """Backfill missing company IDs from `jobs`. Return the `id` and `dates` of updated rows."""
        enriched = backfill_missing_companies(self.read(), jobs)
        backfilled = materialize(enriched.filter("backfilled").select("id", "dates"))
        if dates := collect_distinct_dates(backfilled):
            self._fold(
                lambda df: backfill_missing_companies(df, jobs), dates, compacts=False
            )
        return backfilled

    def _fold(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Iterable[date | None],
        compacts: bool,
    ) -> None:
        """Write a new generation by transforming these dates and those in uncompacted batches."""
        manifest = self._folded()
        batches = self._unfolded(manifest)
        uncompacted = self._read(self.location, [self._folder(*key) for key in batches])
        dates = list({*dates, *collect_distinct_dates(uncompacted)})
        if not dates:
            return
        generation = manifest.generation + 1
        partitions = list(map(_date_partition_dir, dates))
        last_batches = manifest.last_batches | {
            str(run_id): batch_id for run_id, batch_id in batches
        }
        new_manifest = CompactionManifest(
            generation,
            last_batches,
            manifest.holders | dict.fromkeys(partitions, generation),
        )
        df = transform(self.read(dates)).select(*LOG_FIELDS).hint("rebalance", "dates")
        # Sort each date's files by hour so later batches can skip data for unaffected hours.
        sorted_df = df.sortWithinPartitions("dates", "hours")
        with Draft(self._generation(generation)) as staging:
            sorted_df.write.parquet(staging.path, partitionBy="dates")
            (staging / "_contents").write_text_once(json.dumps(new_manifest))
            if not compacts:
                (staging / self._versions_mark(generation).name).write_text_once("")
            staging.publish()
        self._written[generation] = staging
        self._clear_away(
            [(manifest.holders.get(partition), partition) for partition in partitions]
        )

    def _clear_away(self, superseded: list[tuple[int, str]]) -> None:
        """Delete this instance's superseded partitions one generation late, to protect readers."""
        for generation, partition in self._outdated:
            if generation in self._written:
                self._written[generation].discard(partition)
        self._outdated = superseded

    def _generation(self, generation: int) -> Location:
        return self._generations / f"generation={generation:010d}"

    def _versions_mark(self, generation: int) -> Location:
        return self._generation(generation) / "_holds_outdated_versions"

    def _folded(self) -> CompactionManifest:
        latest_dir = self._generations.last("generation=*")
        if latest_dir is None:
            return CompactionManifest(0, {}, {})
        return CompactionManifest(*json.loads((latest_dir / "_contents").read_text()))

    def _unfolded(self, manifest: CompactionManifest) -> list[tuple[int, int]]:
        """Return the sorted `(run_id, batch_id)` pairs of the uncompacted batches."""
        batches = []
        for run_dir in self.location.names():
            pattern = f"batch_id={_glob_greater_than(manifest.last_batches.get(str(_number(run_dir)), -1))}"
            batch_dirs = (self.location / run_dir).names(pattern)
            batches += [
                (_number(run_dir), _number(batch_dir)) for batch_dir in batch_dirs
            ]
        return sorted(batches)

    def _read(self, base_dir: Location, dirs: list[Location]) -> DataFrame:
        if not dirs:
            return empty_frame(self.spark, LOG_FIELDS)
        reader = self.spark.read.schema(to_ddl(LOG_FIELDS)).option(
            "basePath", base_dir.path
        )
        return reader.parquet(*(directory.path for directory in dirs)).select(
            *LOG_FIELDS
        )
