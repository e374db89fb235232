"""Workforce reports."""

from martwright.plans.workforce.job_titles import job_summary, job_summary_for

__all__ = ["job_summary", "job_summary_for"]
