SELECT
    sp_state_code AS state_code,
    count(*) AS beneficiaries,
    sum(cost) AS total_payment,
    sum(usual) AS expected_payment,
    total_payment / nullif(expected_payment, 0) AS cost_index
FROM (
    SELECT
        sp_state_code,
        coalesce(paid, 0) AS cost,
        avg(coalesce(paid, 0)) OVER (PARTITION BY risk_tier) AS usual
    FROM staged_beneficiaries
    JOIN patient_risk_scores USING (beneficiary_id)
    LEFT JOIN (
        SELECT beneficiary_id, sum(claim_payment_amount) AS paid FROM staged_claims GROUP BY ALL
    ) USING (beneficiary_id)
)
GROUP BY sp_state_code
