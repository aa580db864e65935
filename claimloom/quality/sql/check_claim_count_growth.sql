SELECT *, intermediate_claim_count <= staging_claim_count AS passed
FROM (
    SELECT
        (SELECT count(DISTINCT claim_pk) FROM claim_diagnoses) AS intermediate_claim_count,
        (SELECT count(DISTINCT claim_pk) FROM staged_claims) AS staging_claim_count
)
