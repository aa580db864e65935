SELECT * EXCLUDE (icd10_code, icd10_description), icd10_code IS NOT NULL AS has_hcc_match
FROM diagnoses_with_ccsr
LEFT JOIN staged_hcc_mappings ON icd10_code = mapped_icd10_code
