"""``python -m riskframe.llm JOB DATA_DIR [name=value ...]`` runs a corpus job; without arguments it lists all jobs."""

from riskframe.cli import main
from riskframe.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
