"""Collects the DuckDB reference SQL that sits beside each job."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from topicframe.plans import lookup_jobs, matrix_jobs, model_jobs, review_jobs, store_jobs, text_jobs

    return {
        **text_jobs.REFERENCE_SQL,
        **model_jobs.REFERENCE_SQL,
        **lookup_jobs.REFERENCE_SQL,
        **matrix_jobs.REFERENCE_SQL,
        **store_jobs.REFERENCE_SQL,
        **review_jobs.REFERENCE_SQL,
    }
