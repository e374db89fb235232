"""Patient outreach lists, phone numbers and care quality scorecards."""

from martwright.plans.patients.outreach import (
    care_gap_call_list,
    outreach_coverage,
    patient_cohort,
    patient_demographics,
    patient_latest_phone,
    patient_outreach_list,
)
from martwright.plans.patients.phones import patients_linked_by_phone, phone_cleaning
from martwright.plans.patients.scorecards import practice_scorecard, quality_scorecard

__all__ = [
    "patient_outreach_list",
    "patient_cohort",
    "patient_demographics",
    "patient_latest_phone",
    "care_gap_call_list",
    "outreach_coverage",
    "phone_cleaning",
    "patients_linked_by_phone",
    "quality_scorecard",
    "practice_scorecard",
]
