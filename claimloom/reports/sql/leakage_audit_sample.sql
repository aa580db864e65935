SELECT
    claim_type, leakage_reason,
    (row_number() OVER (
        PARTITION BY claim_type, leakage_reason
        ORDER BY md5('audit|' || claim_pk), beneficiary_id, claim_id
    ))::INTEGER AS sample_position,
    beneficiary_id, claim_id, claim_pk,
    count(*) OVER (PARTITION BY claim_type, leakage_reason) AS stratum_claims,
    stratum_claims / least(stratum_claims, 100) AS sample_weight
FROM revenue_leakage_flags
QUALIFY sample_position <= 100
