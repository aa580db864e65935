SELECT *
FROM (
    SELECT
        upper(trim(COLUMNS('_code'), ' ')) AS "\0",
        CASE WHEN regexp_full_match(
            COLUMNS(* EXCLUDE (icd9_code, icd10_code)), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        ) THEN try_cast(COLUMNS(* EXCLUDE (icd9_code, icd10_code)) AS DECIMAL(38, 0)) END AS "\0"
    FROM icd9_to_icd10_gem
)
WHERE icd9_code <> '' AND icd10_code <> '' AND no_map = 0
