from tillcast.catalog import get_module_jobs
from tillcast.cli import main
from tillcast.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
