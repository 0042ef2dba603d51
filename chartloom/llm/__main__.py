"""CLI entry point for the corpus jobs: `python -m chartloom.llm JOB FOLDER [options]`."""

from chartloom.cli import main
from chartloom.llm import jobs

JOBS = (
    jobs.html_extraction,
    jobs.language_predictions,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.secret_report,
    jobs.exact_dedup,
    jobs.jaccard_join,
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
    jobs.benchmark_decontamination,
    jobs.best_fit_packing,
    jobs.hard_negative_triplets,
    jobs.corpus_manifest,
    jobs.manifest_audit,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
