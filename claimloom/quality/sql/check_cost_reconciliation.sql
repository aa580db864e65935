SELECT
    *,
    abs(raw_paid_amount::DECIMAL(38, 6) - int_allocated_amount) AS absolute_diff,
    if(raw_paid_amount = 0, 0, absolute_diff / raw_paid_amount) AS pct_diff,
    pct_diff <= 0.05 AS passed
FROM (
    SELECT
        (SELECT coalesce(sum(claim_payment_amount), 0) FROM staged_claims) AS raw_paid_amount,
        (SELECT coalesce(sum(cost), 0) FROM diagnosis_facts) AS int_allocated_amount
)
