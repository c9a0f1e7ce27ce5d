"""Command-line entry points: ``python -m kestrel.cli <job> ...``.

Jobs:

- ``rank``: edge-list text file to an ``id<TAB>rank`` file, with the input,
  method, steps, threshold, partitions and output folder as options; prints
  vertex and edge counts, quarantined lines and the total rank.
- ``features``: quote-log text file(s) to the comma-separated feature file,
  in train or test mode; prints lines read, kept and rejected.
- ``records``: quote-log text file(s) to the representative record file
  (first purchase in train mode, last row in test mode).
- ``wordcount``: text file(s) to ``(word,count)`` lines; prints the token total.

The session comes from ``spark-submit`` (or a local one); lineage cuts and
the rank round tables go to its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from kestrel.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="kestrel")
    p.add_argument("--checkpoint-dir", default=None,
                   help="shared folder for lineage cuts when the session names none")
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("rank", help="rank the vertices of an edge-list file")
    r.add_argument("--input", required=True)
    r.add_argument("--method", choices=["steps", "threshold", "redistributed"], default="steps")
    r.add_argument("--steps", type=int, default=30)
    r.add_argument("--threshold", type=float, default=0.001)
    r.add_argument("--partitions", type=int, default=None)
    r.add_argument("--output", default=None)

    f = sub.add_parser("features", help="customer feature file from a quote log")
    f.add_argument("--input", required=True)
    f.add_argument("--mode", choices=["train", "test"], default="train")
    f.add_argument("--output", required=True)

    rec = sub.add_parser("records", help="one representative record per customer")
    rec.add_argument("--input", required=True)
    rec.add_argument("--mode", choices=["train", "test"], default="train")
    rec.add_argument("--output", required=True)

    w = sub.add_parser("wordcount", help="(word,count) lines of a text corpus")
    w.add_argument("--input", required=True)
    w.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"kestrel-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir() \
            and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    report: dict
    if args.job == "rank":
        from kestrel.plans.rank_jobs import rank_edge_file

        run = rank_edge_file(spark, args.input, method=args.method, steps=args.steps,
                             threshold=args.threshold, partitions=args.partitions, output=args.output)
        report = {"vertices": run.vertex_count, "edges": run.edge_count,
                  "quarantined_lines": run.quarantined_lines, "total_rank": run.total_rank}
    elif args.job in ("features", "records"):
        from kestrel.plans import features, records
        from kestrel.sources.quotes import quote_log_report, read_quote_log, valid_quote_rows

        raw = read_quote_log(spark, args.input)
        h = valid_quote_rows(raw)
        if args.job == "features":
            features.write_features(features.customer_features(h, mode=args.mode), args.output)
        else:
            picked = records.first_matching_record(h) if args.mode == "train" else records.last_record(h)
            records.write_records(picked, args.output)
        rep = quote_log_report(raw)
        report = {"lines_read": rep.lines_read, "lines_kept": rep.lines_kept,
                  "lines_rejected": rep.lines_rejected, "customers": rep.customers}
    else:
        from kestrel.plans.text_jobs import word_count_file
        from kestrel.sources.text import read_lines

        run = word_count_file(read_lines(spark, args.input), args.output)
        report = {"total_tokens": run.total_tokens}
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())
