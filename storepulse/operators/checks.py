"""Declarative data quality checks. List the violations of one check, or count failures for a suite in one query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import zero_if_null
from storepulse.operators.dedupe import find_duplicate_rows
from storepulse.operators.joins import lookup

Models = Mapping[str, DataFrame]

# Optional row weight. If a model has this column, `quality_report` counts each row that many times.
COPIES_COLUMN = "_copies"


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. Each row with a null counts as one failure."""

    model: str
    column: str
    name = "not_null"

    def violations(self, models: Models) -> DataFrame:
        """Return the rows where the column is null."""
        return models[self.model].filter(F.col(self.column).isNull())


@dataclass(frozen=True)
class Unique:
    """Check that a column is unique, ignoring nulls. Each duplicated value counts as one failure."""

    model: str
    column: str
    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        """Return all rows with a duplicated value."""
        return find_duplicate_rows(
            models[self.model].dropna(subset=self.column), [self.column]
        )


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity against a parent model's column. Each orphaned row counts as one failure."""

    model: str
    column: str
    parent: str
    parent_column: str | None = None
    name = "relationships"

    def parent_values(self, models: Models) -> DataFrame:
        """Return the distinct parent keys that the column may reference."""
        return (
            models[self.parent]
            .select(F.col(self.parent_column or self.column).alias(self.column))
            .distinct()
        )

    def violations(self, models: Models) -> DataFrame:
        """Return the rows whose non-null foreign key has no match in the parent model."""
        df = models[self.model].dropna(subset=self.column)
        return lookup(df, self.parent_values(models), self.column, "left_anti")


Check = NotNull | Unique | Relationship


def _aggregate_results(df: DataFrame, failures: Mapping[Check, Column]) -> DataFrame:
    results = [
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            zero_if_null(count).alias("failures"),
        )
        for check, count in failures.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _count_where(df: DataFrame, condition: Column) -> Column:
    return F.sum(
        F.when(condition, F.col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else 1)
    )


def _count_nulls(df: DataFrame, checks: Sequence[NotNull]) -> DataFrame:
    return _aggregate_results(
        df, {check: _count_where(df, F.isnull(check.column)) for check in checks}
    )


def _count_duplicates(
    df: DataFrame, unique_check: Unique, null_checks: Sequence[NotNull]
) -> DataFrame:
    null_counts = [
        _count_where(df, F.isnull(check.column)).alias(f"_nulls_{check.column}")
        for check in null_checks
    ]
    counts = df.groupBy(unique_check.column).agg(
        _count_where(df, F.lit(True)).alias("_rows"), *null_counts
    )
    failures = {check: F.sum(f"_nulls_{check.column}") for check in null_checks}
    duplicate_count = F.count_if(
        F.col(unique_check.column).isNotNull() & (F.col("_rows") > 1)
    )
    return _aggregate_results(counts, {**failures, unique_check: duplicate_count})


def _count_orphans(models: Models, check: Relationship) -> DataFrame:
    df = models[check.model]
    counts = df.groupBy(check.column).agg(
        _count_where(df, F.isnotnull(check.column)).alias("_rows")
    )
    return _aggregate_results(
        counts.join(check.parent_values(models), check.column, "left_anti"),
        {check: F.sum("_rows")},
    )


def quality_report(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` count. All checks run in a single query, even if some fail.

    A model's null counts are computed in the same pass as its first uniqueness check.
    """
    results = [
        _count_orphans(models, check)
        for check in checks
        if isinstance(check, Relationship)
    ]
    for model in dict.fromkeys(check.model for check in checks):
        null_checks = [
            check
            for check in checks
            if check.model == model and isinstance(check, NotNull)
        ]
        unique_checks = [
            check
            for check in checks
            if check.model == model and isinstance(check, Unique)
        ]
        if unique_checks:
            results.append(
                _count_duplicates(models[model], unique_checks[0], null_checks)
            )
            results.extend(
                _count_duplicates(models[model], check, [])
                for check in unique_checks[1:]
            )
        elif null_checks:
            results.append(_count_nulls(models[model], null_checks))
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )


def trace_violations(
    models: Models, rules: Mapping[Check, str], id_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per `line_no` and violated rule. `id_columns` maps each model to its record id column."""
    violations = (
        check.violations(models).select(
            F.lit(check.model).alias("model"),
            "line_no",
            F.lit(rule).alias("rule"),
            F.col(id_columns[check.model]).alias("record_id"),
        )
        for check, rule in rules.items()
    )
    return reduce(DataFrame.unionByName, violations)


def model_sizes(models: Models, keys: Mapping[str, str]) -> DataFrame:
    """Return the `row_count` and number of `distinct_keys` for each model in `keys`."""
    counts = (
        models[model].agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for model, key in keys.items()
    )
    return reduce(DataFrame.unionByName, counts)
