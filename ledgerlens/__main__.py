"""Run a job from the command line.

    python -m ledgerlens list
    python -m ledgerlens run JOB TABLES_DIR [OUTPUT_DIR]

``run`` prints the first rows of the result, or writes it as parquet to
OUTPUT_DIR when one is given.
"""

from __future__ import annotations

import sys

from ledgerlens.jobs import JOBS
from ledgerlens.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if len(argv) < 3 or argv[1] not in JOBS:
        print(__doc__)
        return 2
    spark = build_session(f"ledgerlens-{argv[1]}")
    df = JOBS[argv[1]](spark, argv[2])
    if len(argv) > 3:
        df.write.parquet(argv[3])
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
