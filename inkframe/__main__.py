"""Command-line runs of the document jobs.

    python -m inkframe recognize-files --input DIR --out DIR [--alpha 0.8] [--tau 2]
    python -m inkframe score-corpus --input DIR [--alpha 0.8] [--tau 2]

``--input`` is a folder of ``.json`` stroke documents (searched recursively);
each file is one stroke keyed by its path.  ``score-corpus`` prints the totals
and exits with status 1 when any document fails.
"""

from __future__ import annotations

import argparse
import sys
from decimal import Decimal

from pyspark.sql import functions as F

from inkframe.operators.rules import default_rules
from inkframe.plans import documents as Dc
from inkframe.session import build_session, materialize
from inkframe.sources.documents import check_documents, read_document_folder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="inkframe")
    parser.add_argument("command", choices=["recognize-files", "score-corpus"])
    parser.add_argument("--input", required=True, help="folder of .json stroke documents")
    parser.add_argument("--out", help="output folder (recognize-files)")
    parser.add_argument("--alpha", default="0.8", help="smoothing weight of the history")
    parser.add_argument("--tau", default="2", help="thinning distance")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    alpha, tau = Decimal(args.alpha), float(args.tau)
    docs = read_document_folder(spark, args.input)
    if args.command == "recognize-files":
        if not args.out:
            parser.error("--out is required for recognize-files")
        rows = Dc.recognize_documents(spark, docs, args.out.rstrip("/"), alpha, tau)
        print(f"{rows.count()} candidate rows written to {args.out}/candidates")
        return 0
    scored = materialize(Dc.score_documents(materialize(check_documents(docs)), default_rules(spark), alpha, tau))
    for r in scored.where(~F.col("passed")).orderBy("path").toLocalIterator():
        print(f"FAIL {r.path}: expected {{{r.expected}}}, got {{{r.actual}}}")
    s = Dc.score_summary(scored).first()
    print(f"{s.passed}/{s.total} passed")
    return 0 if s.all_passed else 1


if __name__ == "__main__":
    sys.exit(main())
