"""DuckDB reference queries used by the tests to verify the workforce reports."""

EMPLOYEES = """
employee_salaries JOIN people_snapshots ON person_id = employee_id
    AND snapshot_date = (SELECT max(snapshot_date) FROM people_snapshots)
"""
SUMMARY = """
count(job_title)::INTEGER AS employees_per_job, (sum(age) // count(age))::INTEGER AS avg_age,
(sum(salary) // count(salary))::INTEGER AS avg_salary
"""

JOB_SUMMARY = f"SELECT job_title, {SUMMARY} FROM {EMPLOYEES} GROUP BY job_title"

JOB_SUMMARY_FOR = f"""
SELECT wanted AS job_title, {SUMMARY}
FROM {EMPLOYEES}
JOIN (VALUES ('Salesman'), ('Accountant')) AS titles (wanted) ON lower(job_title) = lower(wanted)
GROUP BY wanted
"""
