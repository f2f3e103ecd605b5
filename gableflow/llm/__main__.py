from gableflow.cli import main
from gableflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
