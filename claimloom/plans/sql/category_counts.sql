SELECT beneficiary_id, cms_hcc_v28 AS hcc_category, count(*) AS diagnosis_rows
FROM diagnoses_with_hcc
WHERE beneficiary_id IS NOT NULL AND cms_hcc_v28 <> ''
GROUP BY ALL
