"""Apply one corpus operator to a folder of tables, and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.jobs import is_job
from tallyhouse.llm import queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    members = inspect.getmembers(queries, is_job)
    jobs = {name: job for name, job in members if job.__module__ == queries.__name__}
    parser = argparse.ArgumentParser("python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("source", help="the folder with the Parquet tables")
    parser.add_argument("target", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    jobs[arguments.job](spark or build_session(), arguments.source).write.parquet(
        arguments.target
    )


if __name__ == "__main__":
    main()
