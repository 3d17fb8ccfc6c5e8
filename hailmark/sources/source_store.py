"""The landing zone for raw files, laid out as `ROOT/YEAR/FILE_NAME`.

Each landed file is written as a directory of Parquet part files. Single Parquet files copied to
these paths by other tools are read the same way.
"""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    concat,
    lit,
    sha2,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from hailmark.functions.file_names import extract_year_text
from hailmark.operators.fingerprints import fingerprint
from hailmark.runtime import create_empty_df
from hailmark.session import files_kept_open
from hailmark.sources.filesystem import Folder, escape_glob
from hailmark.sources.raw_files import read_raw_trips, with_file_name
from hailmark.sources.schemas import INT, TRIPS_SCHEMA
from hailmark.sources.staging import (
    StagedChange,
    finish_pending_change,
    require_no_pending_change,
)

logger = logging.getLogger(__name__)

# Fallback directory for files whose year segment is not a safe directory name.
NO_YEAR_FOLDER = "unrouted"

# Unsafe file names are stored as this prefix followed by their SHA-256.
ESCAPED_NAME_PREFIX = "name~"

# Spark's file listing skips some names, Hadoop rejects colons, and filesystems limit name length.
_UNSAFE_NAME_PATTERN = re.compile(
    rf"\A(\Z|[._]|{ESCAPED_NAME_PREFIX})|[\x00-\x1f\x7f:/\\]|\._COPYING_\Z"
)
_MAX_NAME_BYTES = 240


def get_storage_path(year: str, file_name: str) -> str:
    """Return a file's path relative to the root: its target key, with unsafe segments replaced.

    `year` is the unvalidated year segment of the name. Rows always keep the original file name.
    """
    if _is_safe_name(year) and _is_safe_name(file_name):
        return f"{year}/{file_name}"
    digest = hashlib.sha256(file_name.encode()).hexdigest()
    return f"{year if _is_safe_name(year) else NO_YEAR_FOLDER}/{ESCAPED_NAME_PREFIX}{digest}"


def _is_safe_name(name: str) -> bool:
    return len(name.encode()) <= _MAX_NAME_BYTES and not _UNSAFE_NAME_PATTERN.search(
        name
    )


@dataclass(frozen=True)
class SourceStore:
    """Raw trips organized by the year in their file name, regardless of request time."""

    spark: SparkSession
    root: str

    def land(
        self,
        raw_df: DataFrame,
        on_file_landed: Callable[[str, str], None] | None = None,
    ) -> dict[str, str]:
        """Write raw trips unmodified, replacing the existing rows of each source file.

        All files are written in one pass without a shuffle, and large files span multiple tasks.
        Files become visible only when complete. They are committed together, or one at a time if
        `on_file_landed` is given, which is called with each name and path. Unchanged files are
        skipped so that downstream streams do not reprocess them.

        Returns a mapping of file name to storage path (see `get_storage_path`).
        """
        change = StagedChange(self.spark, self.root)
        files = self._stage(raw_df, change)
        paths = {name: get_storage_path(year, name) for name, year, _ in files}
        partitions = {name: f"landing_slot={name_hash}" for name, _, name_hash in files}
        staged_paths = {
            name: f"{change.path}/{subdir}" for name, subdir in partitions.items()
        }
        changed = paths.keys() - self._unchanged(raw_df.schema, paths, staged_paths)
        if on_file_landed:
            for part, name in enumerate(sorted(paths)):
                change.publish(
                    {paths[name]: partitions[name]} if name in changed else {}, part
                )
                on_file_landed(name, paths[name])
        else:
            change.publish({paths[name]: partitions[name] for name in sorted(changed)})
        logger.info(
            "landed %d files in %s, %d of them new", len(paths), self.root, len(changed)
        )
        return paths

    def _stage(self, raw_df: DataFrame, change: StagedChange) -> list[list[str]]:
        """Stage the rows partitioned by file name hash, since names may not be path-safe.

        Returns the name, year and hash of each file.
        """
        observation = Observation()
        files = transform(
            collect_set("file_name"),
            lambda name: array(
                name, extract_year_text(name), xxhash64(name).cast("string")
            ),
        )
        # Collect the file names during the write to avoid a second scan.
        observed_df = raw_df.observe(observation, to_json(files).alias("files"))
        hashed_df = observed_df.withColumn("landing_slot", xxhash64("file_name"))
        with files_kept_open(raw_df.sparkSession):
            hashed_df.write.partitionBy("landing_slot").parquet(change.path)
        partitions = change.staged()
        files = json.loads(observation.get["files"]) if partitions else []
        if len(files) != len(partitions):
            raise RuntimeError(
                "two file names share a landing slot; land them one after the other"
            )
        return files

    def _unchanged(
        self,
        schema: StructType,
        paths: Mapping[str, str],
        staged_paths: Mapping[str, str],
    ) -> set[str]:
        """Return the files whose existing and staged rows match; empty if any read fails."""
        folder = Folder(self.spark, self.root)
        existing = [name for name, path in paths.items() if folder.exists(path)]
        if not existing:
            return set()
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        old_df = reader.parquet(
            *(f"{self.root}/{escape_glob(paths[name])}" for name in existing)
        )
        new_df = reader.parquet(*(staged_paths[name] for name in existing))
        sums = [
            F.sum(hash_col.cast("decimal(20,0)"))
            for hash_col in fingerprint(schema.names)
        ]
        old_df, new_df = (
            with_file_name(df).groupBy("file_name").agg(*sums)
            for df in (old_df, new_df)
        )
        try:
            return {row.file_name for row in new_df.intersect(old_df).collect()}
        except Py4JJavaError:
            logger.warning(
                "could not compare with the stored files, so all are replaced"
            )
            return set()

    def recover(self) -> None:
        """Complete a `land` commit that was interrupted while moving files into place."""
        finish_pending_change(Folder(self.spark, self.root))

    def years(self) -> list[int]:
        """Return the years that have a directory, in ascending order."""
        folder = Folder(self.spark, self.root)
        require_no_pending_change(folder)
        return [
            int(name) for name in folder.children() if re.fullmatch("[0-9]{4}", name)
        ]

    def year_folder(self, year: int) -> str:
        """Return the directory for a source year."""
        return f"{self.root}/{year:04d}"

    def read(self) -> DataFrame:
        """Read all trips, adding a `year` column derived from the directory name."""
        folders = {year: {f"{year:04d}"} for year in self.years()}
        folders[None] = set(Folder(self.spark, self.root).children()).difference(
            *folders.values()
        )
        yearly_dfs = (
            self.read_paths(names).withColumn("year", lit(year).cast(INT))
            for year, names in folders.items()
        )
        return reduce(DataFrame.union, yearly_dfs)

    def escaped_names(self) -> DataFrame:
        """Return the original `file_name` and the `stored_name` of each escaped file."""
        folder = Folder(self.spark, self.root)
        paths = (
            f"{year}/{name}"
            for year in folder.children()
            for name in folder.children(year)
        )
        df = self.read_paths(
            path for path in paths if f"/{ESCAPED_NAME_PREFIX}" in path
        )
        stored_name = concat(lit(ESCAPED_NAME_PREFIX), sha2("file_name", 256))
        return df.select("file_name").distinct().withColumn("stored_name", stored_name)

    def read_checked(self) -> DataFrame:
        """Read all trips, validating each file's schema first since other tools may add files."""
        require_no_pending_change(Folder(self.spark, self.root))
        return read_raw_trips(self.spark, self.root)

    def read_paths(self, paths: Iterable[str]) -> DataFrame:
        """Read trips from paths relative to the root, skipping any that do not exist."""
        folder = Folder(self.spark, self.root)
        existing = sorted(filter(folder.exists, set(paths)))
        if not existing:
            return create_empty_df(self.spark, TRIPS_SCHEMA)
        reader = self.spark.read.schema(TRIPS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return with_file_name(
            reader.parquet(*(f"{self.root}/{escape_glob(p)}" for p in existing))
        )
