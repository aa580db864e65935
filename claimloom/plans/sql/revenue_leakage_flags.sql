SELECT
    * EXCLUDE (history, billed),
    coalesce(len(list_filter(history, lambda hcc: NOT list_contains(billed, hcc))), 0)
        AS missing_hcc_count,
    concat(array_to_string(list_filter(history, lambda hcc: NOT list_contains(billed, hcc)), ', '))
        AS missing_hcc_categories,
    mapped_rows > 0 AND hcc_matched_rows = 0 AND missing_hcc_count > 0
        AS is_potential_revenue_leakage,
    CASE
        WHEN mapped_rows = 0 THEN 'no_icd10_mapping'
        WHEN hcc_matched_rows > 0 THEN 'hcc_captured'
        WHEN missing_hcc_count > 0 THEN 'missing_hcc_vs_history'
        ELSE 'review_needed'
    END AS leakage_reason
FROM (
    SELECT
        claim_pk, claim_id, beneficiary_id, claim_type, claim_from_date, claim_thru_date,
        count(*) AS diagnosis_rows,
        count(*) FILTER (has_icd9_to_icd10_map) AS mapped_rows,
        count(*) FILTER (has_hcc_match) AS hcc_matched_rows
    FROM diagnoses_with_hcc
    GROUP BY ALL
)
JOIN (
    SELECT claim_pk, list(concat(cms_hcc_v28)) AS billed FROM diagnoses_with_hcc GROUP BY ALL
) USING (claim_pk)
LEFT JOIN (
    SELECT beneficiary_id, list(hcc_category ORDER BY hcc_category) AS history
    FROM category_counts
    GROUP BY ALL
) USING (beneficiary_id)
