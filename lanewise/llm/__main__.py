"""Run a built-in corpus job on a folder of Parquet tables."""

from argparse import ArgumentParser

from lanewise.llm import queries
from lanewise.session import build_session

JOBS = (
    queries.embedding_dedup,
    queries.exact_search,
    queries.html_extraction,
    queries.jaccard_join,
    queries.personal_data,
    queries.sequence_packing,
    queries.source_mixing,
    queries.substring_dedup,
    queries.toxicity_scores,
)

if __name__ == "__main__":
    by_name = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="lanewise.llm", description=__doc__)
    parser.add_argument("job", choices=by_name)
    parser.add_argument("corpus", help="folder with the tables that the job reads")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args()
    by_name[arguments.job](build_session(), arguments.corpus).write.parquet(
        arguments.output
    )
