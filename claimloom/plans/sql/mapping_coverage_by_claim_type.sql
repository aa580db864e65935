SELECT
    claim_type,
    count(*) AS diagnosis_rows,
    count(*) FILTER (has_icd9_to_icd10_map) AS mapped_to_icd10_rows,
    count(*) FILTER (has_ccsr_match) AS ccsr_matched_rows,
    count(*) FILTER (has_hcc_match) AS hcc_matched_rows,
    floor(mapped_to_icd10_rows * 1e6 / diagnosis_rows + 0.5) / 1e6 AS icd9_to_icd10_map_rate,
    floor(ccsr_matched_rows * 1e6 / diagnosis_rows + 0.5) / 1e6 AS ccsr_match_rate,
    floor(hcc_matched_rows * 1e6 / diagnosis_rows + 0.5) / 1e6 AS hcc_match_rate
FROM diagnoses_with_hcc
GROUP BY claim_type
