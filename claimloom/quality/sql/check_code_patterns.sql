SELECT
    dataset, column_name,
    len(entries) AS rows_checked,
    len([value FOR value IN entries IF NOT regexp_full_match(
        value, if(column_name = 'icd9_code', '[0-9VE][0-9A-Z]{2,4}', '[A-Z0-9.]{3,8}')
    )]) AS failures
FROM tested_values
WHERE column_name LIKE 'icd%' AND dataset NOT IN ('icd9_to_icd10_gem', 'claim_diagnoses')
