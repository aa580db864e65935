SELECT
    icd9_code,
    CASE
        WHEN NOT regexp_full_match(icd9_code, '[0-9VE][0-9A-Z]{2,4}') THEN 'malformed'
        WHEN icd9_code IN (SELECT upper(trim(gem.icd9_code, ' ')) FROM icd9_to_icd10_gem AS gem)
            THEN 'no_usable_target'
        ELSE 'not_listed'
    END AS reason,
    count(*) AS diagnosis_rows,
    count(DISTINCT diagnosis_code) AS spellings,
    count(DISTINCT claim_pk) AS claims,
    count(DISTINCT beneficiary_id) AS beneficiaries,
    sum(cost) AS total_allocated_cost
FROM diagnosis_facts
WHERE mapped_icd10_code IS NULL
GROUP BY icd9_code
