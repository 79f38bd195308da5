"""A merge-on-read Parquet table that supports incremental upserts without rewriting existing data."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import folders
from storepulse.operators.joins import semi_join_null_safe, lookup, prefilter_with_bloom

# The partition column to reference in the filter passed to `KeyedTable.read`.
PARTITION_COLUMN = "_partition"

BatchId = int | str

# A commit's rows are stored in one subdirectory per change type: full snapshot, insert, update or delete.
_WHOLE = "whole"
_INSERT = "insert"
_UPDATE = "update"
_DELETE = "delete"
_VISIBLE = {_WHOLE, _INSERT, _UPDATE}
_SUPERSEDING = {_UPDATE, _DELETE}

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_DIR_PATTERN = re.compile(
    r".*/commit-(?P<number>\d+)(?:-since-(?P<since>\d+))?(?:-batch-(?P<batch>\w+))?-\w+"
)


class _Commit(NamedTuple):
    """A directory of changes covering all commits from `since` through `number`."""

    number: int
    since: int
    path: str
    batch: str | None
    changes: set[str]


class KeyedTable:
    """A table that stores each write in its own commit directory, visible once its commit marker exists.

    Write cost is proportional to the changed rows, an interrupted write leaves the table unchanged, and a
    DataFrame from `read` remains a valid snapshot during later writes. Writes with a `batch` ID are
    idempotent, so replaying a batch has no effect. Readers never scan more than `compact_after` commits.
    Rows are partitioned by the integer `partition` expression, if given. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition = partition
        self.compact_after = compact_after
        self._known: list[_Commit] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(self._commits())

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether the given batch has been committed."""
        return any(commit.batch == str(batch) for commit in self._commits())

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current rows (none if the table is missing). A filter on `PARTITION_COLUMN` prunes partitions."""
        commits = _get_active_commits(self._commits())
        df = self._scan(commits, _VISIBLE)
        return self._current(
            df if partition_filter is None else df.filter(partition_filter), commits
        )

    def last_partition(self) -> int | None:
        """Return the highest partition value that has files, using only the file listing."""
        files = self._scan(_get_active_commits(self._commits()), _VISIBLE).inputFiles()
        return max(
            map(int, re.findall(rf"/{PARTITION_COLUMN}=(-?\d+)/", " ".join(files))),
            default=None,
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in `df`. A Bloom filter drops most others before any shuffle."""
        keys_df = df.select(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        ).distinct()
        commits = _get_active_commits(self._commits())
        candidates = self._current(
            self._scan(commits, _VISIBLE),
            commits,
            lambda scan_df: prefilter_with_bloom(scan_df, keys_df),
        )
        return semi_join_null_safe(candidates, keys_df, self.keys)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the committed rows."""
        return self._commit(df, _WHOLE)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append `df` and return the committed rows. The caller must ensure its keys are not already in the table."""
        return self._commit(df, _INSERT, batch)

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        remove: Column | None = None,
        is_new: Column | bool = False,
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows with matching keys, and return the committed rows.

        Rows where `remove` is true delete their key instead. Use `is_new` to flag keys known to be new,
        so that readers can skip checking for older rows with those keys.
        """
        if remove is None and isinstance(is_new, bool):
            return self._commit(df, _INSERT if is_new else _UPDATE, batch)
        upsert_type = F.when(F.lit(is_new), _INSERT).otherwise(_UPDATE)
        return self._commit(
            df,
            (
                upsert_type
                if remove is None
                else F.when(remove, _DELETE).otherwise(upsert_type)
            ),
            batch,
        )

    def compact(self) -> None:
        """Rewrite the current rows as one commit."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List directories not needed for the current snapshot or to replay the latest batch, for retention cleanup."""
        commits = self._commits()
        retained_commits = [
            *_get_active_commits(commits),
            *[commit for commit in commits if commit.batch][-1:],
        ]
        return [commit.path for commit in commits if commit not in retained_commits]

    def _commits(self) -> list[_Commit]:
        """Return all completed commits. After the first listing, only commits newer than the cached ones are listed."""
        while new_commits := self._list(
            f"{self._known[-1].number + 1:08d}-*" if self._known else "*"
        ):
            self._known = [*self._known, *new_commits]
        return self._known

    def _list(self, pattern: str) -> list[_Commit]:
        entries_by_dir, commits = defaultdict(set), []
        for entry in folders.matching(
            self.spark, f"{self.path}/commit-{pattern}/{{{_COMMIT_MARKER},_change=*}}"
        ):
            commit_dir, _, name = entry.rpartition("/")
            entries_by_dir[commit_dir].add(name.removeprefix("_change="))
        for commit_dir, names in entries_by_dir.items():
            if _COMMIT_MARKER in names:
                match = _COMMIT_DIR_PATTERN.fullmatch(commit_dir)
                since = 1 if _WHOLE in names else int(match["since"] or match["number"])
                commits.append(
                    _Commit(
                        int(match["number"]), since, commit_dir, match["batch"], names
                    )
                )
        return sorted(commits)

    def _scan(self, commits: Sequence[_Commit], change_types: set[str]) -> DataFrame:
        paths = [
            f"{commit.path}/_change={change_type}"
            for commit in commits
            for change_type in sorted(commit.changes & change_types)
        ]
        storage_schema = (
            StructType(list(self.schema))
            .add("_commit", "integer")
            .add(PARTITION_COLUMN, "integer")
        )
        # Without this option, Spark rejects partition directories under multiple base paths.
        df = (
            self.spark.read.schema(storage_schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)

    def _current(
        self,
        scan_df: DataFrame,
        commits: Sequence[_Commit],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Drop scanned rows that a later commit updated or deleted. `prefilter` may filter by key."""
        df = prefilter(scan_df)
        if any(commit.changes & _SUPERSEDING for commit in commits[1:]):
            latest_changes = (
                prefilter(self._scan(commits[1:], _SUPERSEDING))
                .groupBy(*(F.col(key).alias(f"_new_{key}") for key in self.keys))
                .agg(F.max("_commit").alias("_new_commit"))
            )
            key_conditions = [
                F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in self.keys
            ]
            df = lookup(
                df,
                latest_changes,
                [*key_conditions, F.col("_commit") < F.col("_new_commit")],
                "left_anti",
            )
        return df.drop("_commit", PARTITION_COLUMN)

    def _commit(
        self, df: DataFrame, change_type: Column | str, batch: BatchId | None = None
    ) -> DataFrame:
        commit = next(
            (commit for commit in self._commits() if commit.batch == str(batch)), None
        )
        if commit is None:
            if change_type is not _WHOLE:
                self._merge_commits()
            columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
            partition = F.lit(self.partition).cast("int").alias(PARTITION_COLUMN)
            commit_number = F.lit(self._next_number()).alias("_commit")
            suffix = "" if batch is None else f"-batch-{batch}"
            commit_df = df.select(
                *columns, commit_number, partition, F.lit(change_type).alias("_change")
            )
            commit = self._write(
                commit_df, suffix, change_type if isinstance(change_type, str) else None
            )
        return self._scan([commit], _VISIBLE).drop("_commit", PARTITION_COLUMN)

    def _merge_commits(self) -> None:
        """At the compaction threshold, merge from the first commit covering no more commits than all later ones combined.

        A row is thus rewritten only when its commit's range doubles, or about log n times over n commits.
        """
        active_commits = _get_active_commits(self._commits())
        if len(active_commits) < self.compact_after:
            return
        candidate_indexes = (
            i
            for i, commit in enumerate(active_commits)
            if commit.number - commit.since < active_commits[-1].number - commit.number
        )
        start_index = next(candidate_indexes, len(active_commits) - 2)
        if start_index == 0:
            self.compact()
        else:
            change_types = (_INSERT, _UPDATE, _DELETE)
            change_dfs = (
                self._scan(active_commits[start_index:], {change_type}).withColumn(
                    "_change", F.lit(change_type)
                )
                for change_type in change_types
            )
            self._write(
                reduce(DataFrame.unionByName, change_dfs),
                f"-since-{active_commits[start_index].since:08d}",
            )

    def _next_number(self) -> int:
        return self._known[-1].number + 1 if self._known else 1

    def _write(
        self, df: DataFrame, suffix: str, static_change_type: str | None = None
    ) -> _Commit:
        path = f"{self.path}/commit-{self._next_number():08d}{suffix}-{uuid.uuid4().hex[:8]}"
        partition_columns = [] if self.partition is None else [PARTITION_COLUMN]
        if static_change_type:
            df.drop("_change").write.parquet(
                f"{path}/_change={static_change_type}",
                partitionBy=partition_columns or None,
            )
        else:
            df.write.parquet(path, partitionBy=["_change", *partition_columns])
        folders.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")
        return self._commits()[-1]


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later compaction or overwrite."""
    active_commits = []
    for commit in reversed(commits):
        if not active_commits or commit.number < active_commits[0].since:
            active_commits.insert(0, commit)
    return active_commits
