SELECT
    claim_type,
    date_trunc('month', claim_thru_date)::DATE AS service_month,
    count(*) AS diagnosis_rows,
    count(best.icd10_code) AS mapped_to_icd10_rows,
    count(clinical.icd10_code) AS ccsr_matched_rows,
    count(risk.icd10_code) AS hcc_matched_rows,
    floor(mapped_to_icd10_rows * 1e6 / diagnosis_rows + 0.5) / 1e6 AS icd9_to_icd10_map_rate
FROM (FROM typed_claims UNPIVOT (cell FOR cell_name IN (COLUMNS('icd9_dgns_cd'))))
LEFT JOIN icd9_to_icd10_map AS best
    ON best.icd9_code = regexp_replace(upper(replace(cell, 'ß', 'SS')), '[^A-Z0-9]', '', 'g')
LEFT JOIN staged_ccsr_mappings AS clinical ON clinical.icd10_code = best.icd10_code
LEFT JOIN staged_hcc_mappings AS risk ON risk.icd10_code = best.icd10_code
WHERE trim(cell, ' ') <> ''
GROUP BY 1, 2
