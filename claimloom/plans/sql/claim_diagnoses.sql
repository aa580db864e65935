SELECT
    claim_pk, beneficiary_id, claim_id, claim_type, claim_from_date, claim_thru_date,
    claim_payment_amount,
    upper(cell_name) AS diagnosis_position,
    -- DuckDB changes case letter by letter, while Unicode upper-cases the sharp s to two letters.
    upper(replace(trim(cell, ' '), 'ß', 'SS')) AS diagnosis_code,
    regexp_replace(diagnosis_code, '[^A-Z0-9]', '', 'g') AS icd9_code
FROM staged_claims
UNPIVOT (cell FOR cell_name IN (COLUMNS('icd9_dgns_cd')))
WHERE trim(cell, ' ') <> ''
