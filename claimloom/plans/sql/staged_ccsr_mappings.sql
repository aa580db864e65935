SELECT * RENAME (
    icd_10_cm_code AS icd10_code,
    icd_10_cm_code_description AS icd10_description,
    default_ccsr_category_description_ip AS default_ccsr_description_ip,
    default_ccsr_category_description_op AS default_ccsr_description_op,
    rationale_for_default_assignment AS default_assignment_rationale
)
FROM (
    SELECT DISTINCT ON (icd_10_cm_code) *
    FROM ccs_mappings
    WHERE icd_10_cm_code <> ''
    ORDER BY ALL NULLS LAST
)
