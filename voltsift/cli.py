"""Command-line interface for running a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from voltsift.plans import (
    cleaning,
    daily,
    diagnosis,
    evaluation,
    features,
    ingest,
    labeling,
    models,
    profiling,
    study,
    updates,
)
from voltsift.session import session_builder
from voltsift.sources.tables import OutputFolder
from voltsift.streaming import days, monitors, readings

_BATCH_MODULES = (
    ingest,
    labeling,
    profiling,
    cleaning,
    daily,
    updates,
    features,
    models,
    evaluation,
    study,
    diagnosis,
)
_MODULES = (*_BATCH_MODULES, readings, days, monitors)

# Results of up to _REPORT_ROWS rows are reports and print in full. Larger ones are truncated to _PREVIEW_ROWS.
_REPORT_ROWS, _PREVIEW_ROWS = 1000, 20


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    modules: Sequence[ModuleType] = _MODULES,
) -> DataFrame:
    """Run a job. If ``output_dir`` is set, write its side tables there and its result to ``results/<name>``."""
    job = discover_jobs(modules)[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir=output_dir)
        if accepts_output_dir
        else job(spark, data_dir)
    )
    return (
        OutputFolder(spark, output_dir).write(f"results/{name}", result_df)
        if output_dir
        else result_df
    )


def show(df: DataFrame, n_rows: int | None = None) -> None:
    """Print the first ``n_rows`` rows. By default, print small results in full and preview larger ones."""
    head = df.limit((_REPORT_ROWS if n_rows is None else n_rows) + 1).toArrow()
    row_limit = (
        n_rows
        if n_rows is not None
        else len(head) if len(head) <= _REPORT_ROWS else _PREVIEW_ROWS
    )
    df.sparkSession.createDataFrame(head, df.schema).show(row_limit, truncate=40)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    jobs = discover_jobs(modules)
    summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="voltsift",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="folder for the result and the job's other tables",
    )
    parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        help="rows to print (default: a whole report, or else 20)",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("voltsift").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    show(run_job(spark, args.job, args.data_dir, args.output, modules), args.show)
