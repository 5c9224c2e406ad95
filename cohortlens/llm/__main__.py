"""Run a corpus job with ``python -m cohortlens.llm`` or ``spark-submit``."""

from cohortlens.cli import main
from cohortlens.llm import jobs

main(
    jobs=(
        jobs.apply_quality_rules,
        jobs.score_toxicity,
        jobs.dedup_lines,
        jobs.dedup_exact_copies,
        jobs.dedup_near_copies,
        jobs.dedup_passages,
        jobs.round_trip_byte_bpe,
        jobs.pack_corpus,
        jobs.export_token_files,
        jobs.archive_pages,
    )
)
