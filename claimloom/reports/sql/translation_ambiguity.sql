WITH candidates AS (
    SELECT DISTINCT icd9_code, icd10_code, coalesce(nullif(cms_hcc_v28, ''), 'NONE') AS outcome
    FROM usable_translations
    LEFT JOIN staged_hcc_mappings USING (icd10_code)
),
chosen AS (
    SELECT
        icd9_code,
        icd10_code AS chosen_icd10_code,
        icd10_description AS chosen_description,
        outcome AS chosen_outcome
    FROM icd9_to_icd10_map
    JOIN candidates USING (icd9_code, icd10_code)
    LEFT JOIN staged_icd10_codes USING (icd10_code)
),
billed AS (
    SELECT icd9_code, count(*) AS diagnosis_rows, count(DISTINCT beneficiary_id) AS beneficiaries
    FROM claim_diagnoses
    GROUP BY ALL
)
SELECT
    chosen.*, diagnosis_rows, beneficiaries,
    count(*) AS candidate_count,
    string_agg(DISTINCT outcome, ', ' ORDER BY outcome) FILTER (outcome <> chosen_outcome)
        AS other_outcomes
FROM chosen
JOIN billed USING (icd9_code)
JOIN candidates USING (icd9_code)
GROUP BY ALL
HAVING count(DISTINCT outcome) > 1
