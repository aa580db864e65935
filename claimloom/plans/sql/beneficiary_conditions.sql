SELECT
    beneficiary_id,
    count(DISTINCT claim_pk) AS total_claims,
    count(*) AS total_diagnosis_rows,
    count(*) FILTER (has_ccsr_match) AS matched_ccsr_rows,
    count(*) FILTER (has_hcc_match) AS matched_hcc_rows,
    floor(matched_ccsr_rows * 1e6 / total_diagnosis_rows + 0.5) / 1e6 AS ccsr_match_rate,
    floor(matched_hcc_rows * 1e6 / total_diagnosis_rows + 0.5) / 1e6 AS hcc_match_rate,
    concat(string_agg(DISTINCT ccsr_category_1, ', ' ORDER BY ccsr_category_1)) AS ccsr_categories,
    concat(string_agg(DISTINCT cms_hcc_v28, ', ' ORDER BY cms_hcc_v28)) AS hcc_categories
FROM diagnoses_with_hcc
GROUP BY beneficiary_id
