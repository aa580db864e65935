SELECT
    diagnosis.*,
    best.icd10_code AS mapped_icd10_code,
    COLUMNS('^(approximate|combination|scenario|choice_list)$') AS "icd9_to_icd10_\1",
    best.icd10_code IS NOT NULL AS has_icd9_to_icd10_map,
    category.* EXCLUDE (icd10_code, icd10_description, default_assignment_rationale),
    category.icd10_code IS NOT NULL AS has_ccsr_match
FROM claim_diagnoses AS diagnosis
LEFT JOIN icd9_to_icd10_map AS best ON best.icd9_code = diagnosis.icd9_code
LEFT JOIN staged_ccsr_mappings AS category ON category.icd10_code = best.icd10_code
