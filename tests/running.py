"""Helpers for running jobs concurrently and inspecting their executed plans."""

import re
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import JOBS


def run_jobs(
    spark: SparkSession, input_dir: str, job_names: Iterable[str], **options
) -> dict[str, Future]:
    """Run the named jobs and return a future for each result as an Arrow table.

    Jobs run concurrently because they spend most of their time waiting when the input is small.
    """

    def run_job(name: str):
        return JOBS[name](spark, input_dir, **options).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_row_counts(plans: Iterable[str], source: str = "") -> list[int]:
    """Return the row count of each file scan in `executed_plans` whose description contains `source`."""
    scans = [
        node
        for plan in plans
        for node in plan.splitlines()
        if "<b>Scan " in node and source in node
    ]
    return [
        int(count.replace(",", ""))
        for count in re.findall(r"number of output rows: ([\d,]+)", "".join(scans))
    ]


def get_shuffle_row_counts(plans: Iterable[str]) -> list[int]:
    """Return the number of rows written by each shuffle in `executed_plans`."""
    return [
        int(count.replace(",", ""))
        for count in re.findall(r"shuffle records written: ([\d,]+)", "".join(plans))
    ]


def get_total_shuffle_bytes(plans: Iterable[str]) -> float:
    """Return the total bytes written by all shuffles in `executed_plans`."""
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}
    sizes = re.findall(r"shuffle bytes written\D*([\d.]+) (\w+)", "".join(plans))
    return sum(float(size) * bytes_per_unit[unit] for size, unit in sizes)
