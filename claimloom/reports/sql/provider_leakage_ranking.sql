SELECT
    *,
    CASE WHEN claim_count >= 20 THEN dense_rank() OVER (
        PARTITION BY claim_type, claim_count >= 20 ORDER BY leakage_rate DESC
    ) END::INTEGER AS leakage_rank
FROM (
    SELECT
        claim.claim_type,
        if(claim.claim_type = 'carrier', prf_physn_npi_1, prvdr_num) AS provider_id,
        count(*) AS claim_count,
        count(*) FILTER (is_potential_revenue_leakage) AS leakage_claims,
        floor(leakage_claims * 1e4 / claim_count + 0.5) / 1e4 AS leakage_rate,
        coalesce(sum(claim_payment_amount) FILTER (is_potential_revenue_leakage), 0)
            AS flagged_payment
    FROM revenue_leakage_flags AS flag
    JOIN staged_claims AS claim
        ON claim.claim_type = flag.claim_type
        AND claim.beneficiary_id IS NOT DISTINCT FROM flag.beneficiary_id
        AND claim.claim_id IS NOT DISTINCT FROM flag.claim_id
    GROUP BY 1, 2
)
WHERE provider_id <> ''
