"""Runs the corpus jobs as ``python -m channelbook.llm``."""

import sys

from channelbook.cli import discover_jobs, main
from channelbook.llm import exports, jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs, exports), program="channelbook.llm"))
