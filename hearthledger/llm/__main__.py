"""Run one corpus job: ``python -m hearthledger.llm JOB --input-dir FOLDER --output FOLDER``."""

import sys

from hearthledger import cli
from hearthledger.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(cli.main(jobs=JOBS))
