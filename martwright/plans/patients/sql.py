"""DuckDB reference queries that the tests use to verify the patient jobs."""

FORMATTED_PHONE = "cleaned[1:3] || '-' || cleaned[4:6] || '-' || cleaned[7:10]"

PATIENTS = r"""
WITH RECURSIVE cohort AS (
    SELECT DISTINCT master_key FROM patient_records
    WHERE id_organization = 279 AND starts_with(master_key, '292')
), homes AS (
    SELECT master_key, psn_first AS first_name, psn_last AS last_name, psn_dob AS date_of_birth,
           pcp_practice_name AS client_name
    FROM patient_records WHERE id_status = 1 AND id_organization = id_master_organization
    QUALIFY row_number() OVER (PARTITION BY master_key
                               ORDER BY psn_first, psn_last, psn_dob, pcp_practice_name) = 1
), judged AS (
    SELECT *,
           regexp_replace(translate(phone, ' -()/*xX', ''), '[cC][aA][lL][lL][sS]', '', 'g')
               AS cleaned,
           CASE WHEN coalesce(upper(phone_type), '') NOT IN ('CELL', 'HOME') THEN 'type'
                WHEN coalesce(trim(phone, ' '), '') = '' THEN 'blank'
                WHEN regexp_matches(phone, '[A-Za-z]') THEN 'letter'
                WHEN length(cleaned) <> 10 THEN 'length'
                ELSE 'usable' END AS verdict
    FROM patient_phones
), usable AS (
    FROM judged WHERE verdict = 'usable' AND master_key IS NOT NULL
), newest AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY master_key
                               ORDER BY date_updated DESC NULLS LAST, cleaned) = 1
), reachable AS (
    FROM newest SEMI JOIN (FROM patient_records WHERE indexed_on IS NOT NULL) USING (master_key)
), findings AS (
    SELECT *, regexp_extract(translate(recommendation, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                       'abcdefghijklmnopqrstuvwxyz'),
                             '(current|invalid|incl|excl|exception)\z') AS ending
    FROM care_recommendations WHERE ending <> ''
)"""


def build_scorecard_sql(keys: str, from_clause: str = "findings") -> str:
    """Build the scorecard query grouped by ``keys``. Integer arithmetic keeps rounding exact."""
    return f"""{PATIENTS}
    SELECT * EXCLUDE (eligible),
           (sign(eligible) * ((2000 * met + abs(eligible)) // (2 * abs(eligible))) * 0.1)
               ::DECIMAL(20, 1) AS performance_rate
    FROM (SELECT *, nullif(denominator - exceptions, 0) AS eligible
          FROM (SELECT {keys}, count(*) FILTER (ending = 'current') AS met,
                       count(*) FILTER (ending = 'invalid') AS not_met,
                       count(*) FILTER (ending = 'incl') AS denominator,
                       count(*) FILTER (ending = 'excl') AS exclusions,
                       count(*) FILTER (ending = 'exception') AS exceptions
                FROM {from_clause} GROUP BY ALL))"""


PATIENT_COHORT = f"{PATIENTS} SELECT master_key AS mrn FROM cohort"

PATIENT_DEMOGRAPHICS = f"""{PATIENTS}
SELECT master_key AS mrn, first_name, last_name, date_of_birth, client_name
FROM cohort LEFT JOIN homes USING (master_key)
"""

PATIENT_LATEST_PHONE = f"""{PATIENTS}
SELECT master_key AS mrn, cleaned AS phone_number, date_updated
FROM cohort LEFT JOIN reachable USING (master_key)
"""

PATIENT_OUTREACH_LIST = f"""{PATIENTS}
SELECT master_key AS mrn, first_name, last_name, date_of_birth, client_name,
       {FORMATTED_PHONE} AS phone_number
FROM cohort LEFT JOIN homes USING (master_key) LEFT JOIN reachable USING (master_key)
"""

CARE_GAP_CALL_LIST = f"""{PATIENTS},
gaps AS (
    SELECT master_key, prot_code FROM findings WHERE ending = 'incl' AND prot_code IS NOT NULL
    EXCEPT
    SELECT master_key, prot_code FROM findings WHERE ending IN ('current', 'excl', 'exception')
)
SELECT master_key AS mrn, prot_code, {FORMATTED_PHONE} AS phone_number
FROM cohort JOIN gaps USING (master_key) LEFT JOIN reachable USING (master_key)
"""

OUTREACH_COVERAGE = f"""
SELECT client_name, count(*) AS patients, count(phone_number) AS reachable,
       count(*) - count(master_key) AS not_indexed,
       patients - reachable - not_indexed AS no_usable_phone,
       reachable / patients * 100 AS reachable_percentage
FROM ({PATIENT_OUTREACH_LIST})
LEFT JOIN (SELECT DISTINCT master_key FROM patient_records WHERE indexed_on IS NOT NULL)
     ON master_key = mrn
GROUP BY client_name
"""

PHONE_CLEANING = f"""{PATIENTS}
SELECT master_key, phone, phone_type, cleaned, verdict,
       if(verdict = 'usable', {FORMATTED_PHONE}, NULL) AS formatted
FROM judged
"""

PATIENTS_LINKED_BY_PHONE = f"""{PATIENTS},
held AS (SELECT DISTINCT master_key, cleaned FROM usable WHERE cleaned <> '0000000000'),
reached (master_key, other) AS (
    SELECT master_key, master_key FROM held
    UNION
    SELECT reached.master_key, b.master_key
    FROM reached JOIN held a ON a.master_key = reached.other JOIN held b USING (cleaned)
)
SELECT master_key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY ALL
"""

QUALITY_SCORECARD = build_scorecard_sql("prot_code")
PRACTICE_SCORECARD = build_scorecard_sql(
    "client_name, prot_code", "findings LEFT JOIN homes USING (master_key)"
)
