"""Run one job and write its result.

    spark-submit --py-files sluice.zip sluice/__main__.py JOB TABLES_DIR OUT [--format parquet]
    python -m sluice JOB TABLES_DIR OUT

The session comes from the environment (spark-submit, spark-defaults); the
settings the jobs rely on are applied only where they are unset.
"""

from __future__ import annotations

import argparse

from sluice.jobs import JOB_NAMES, job
from sluice.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOB_NAMES))
    parser.add_argument("tables_dir")
    parser.add_argument("out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    job(args.job)(spark, args.tables_dir).write.format(args.format).mode(args.mode).save(args.out)


if __name__ == "__main__":
    main()
