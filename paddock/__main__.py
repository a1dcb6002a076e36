"""Command line: run one report over a feed folder and show or save it.

    python -m paddock list
    python -m paddock dominant_drivers /data/feed
    python -m paddock lap_gap_to_leader /data/feed --out /data/reports/gaps --master local[8]
    python -m paddock load /data/raw /data/warehouse 2021-03-21 2021-03-28 --source api
"""

from __future__ import annotations

import argparse
import inspect

from paddock import reports
from paddock.session import build_session


def _reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "feed_dir"]
            and name not in ("state", "finish_position_model_report")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", help="report name, 'list', or 'load' to run the drop-by-drop jobs")
    parser.add_argument("args", nargs="*", help="feed folder; for 'load': raw root, warehouse, dates")
    parser.add_argument("--out", help="write the report as Parquet to this folder instead of showing it")
    parser.add_argument("--source", default="feed", help="data_source lineage value for 'load'")
    parser.add_argument("--checkpoint-dir", help="scratch folder that the whole cluster shares, unless the session names one")
    parser.add_argument("--master", help="Spark master for local runs")
    opts = parser.parse_args(argv)
    available = _reports()
    if opts.report == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(master=opts.master, conf={"spark.checkpoint.dir": opts.checkpoint_dir} if opts.checkpoint_dir else None)
    if opts.report == "load":
        from paddock.plans.refresh import run_drops
        from paddock.sources import Warehouse

        raw_root, warehouse, *dates = opts.args
        run_drops(spark, Warehouse(warehouse), raw_root, dates, opts.source)
        return
    df = available[opts.report](spark, opts.args[0])
    if opts.out:
        df.write.mode("overwrite").parquet(opts.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
