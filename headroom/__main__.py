"""Run one job from the command line: ``python -m headroom JOB DATA_DIR [options]``.

Prints the first rows of the result, or writes it as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect

from headroom import jobs
from headroom.session import OUTPUT_DIR_CONF, build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m headroom", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per input table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--output-dir", default=None, help=f"root for stored results (sets {OUTPUT_DIR_CONF})")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", default=None, help="also write the result as Parquet to this path")
    args = parser.parse_args(argv)
    conf = {OUTPUT_DIR_CONF: args.output_dir} if args.output_dir else {}
    spark = build_session(args.master, conf=conf)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
