"""CLI for the corpus jobs: ``python -m tarnwatch.llm JOB --input FOLDER --output FOLDER``."""

import sys

from tarnwatch.cli import main
from tarnwatch.jobs import Job
from tarnwatch.llm import jobs

COMMANDS = {
    func.__name__: Job(func, stores_result=False, gate=None)
    for func in (
        jobs.quality_scores,
        jobs.secret_findings,
        jobs.substring_dedup,
        jobs.line_dedup,
        jobs.simhash_dedup,
        jobs.url_verdicts,
        jobs.benchmark_contamination,
        jobs.embedding_dedup,
        jobs.token_counts,
        jobs.piece_encoding,
        jobs.suffix_array_dedup,
        jobs.lexical_search,
        jobs.tokenizer_alignment,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
