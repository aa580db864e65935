WITH RECURSIVE neighbours AS (
    SELECT DISTINCT one.icd9_code AS code, other.icd9_code AS neighbour
    FROM usable_translations AS one
    JOIN usable_translations AS other USING (icd10_code)
),
reachable (icd9_code, code) AS (
    SELECT code, code FROM neighbours
    UNION
    SELECT icd9_code, neighbour FROM reachable JOIN neighbours USING (code)
),
members AS (
    SELECT icd9_code, min(code) AS family_id FROM reachable GROUP BY ALL
)
SELECT
    icd9_code, family_id, family_icd9_codes, family_icd10_codes, family_diagnosis_rows,
    family_allocated_cost
FROM members
JOIN (
    SELECT
        family_id,
        count(DISTINCT icd9_code) AS family_icd9_codes,
        count(DISTINCT icd10_code) AS family_icd10_codes
    FROM members
    JOIN usable_translations USING (icd9_code)
    GROUP BY ALL
) USING (family_id)
JOIN (
    SELECT
        family_id,
        count(claim_pk) AS family_diagnosis_rows,
        coalesce(sum(cost), 0) AS family_allocated_cost
    FROM members
    LEFT JOIN diagnosis_facts USING (icd9_code)
    GROUP BY ALL
) USING (family_id)
