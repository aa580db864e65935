SELECT icd10_code, min(description) AS icd10_description
FROM icd10_codes
WHERE icd10_code <> ''
GROUP BY ALL
