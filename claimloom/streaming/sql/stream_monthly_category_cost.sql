-- The shares are worked out again, because physician claims with the same key don't count here.
SELECT
    ccsr_category, service_month,
    count(*) AS diagnosis_rows,
    sum(sign(paid) * ((abs(paid) * 2000000 // shares + 1) // 2))::DECIMAL(38, 0) * 0.000001
        AS total_allocated_cost
FROM (
    SELECT
        ccsr_category, service_month,
        coalesce(claim_payment_amount, 0)::HUGEINT AS paid,
        count(*) OVER (PARTITION BY claim_pk) AS shares
    FROM diagnosis_facts
    WHERE claim_type <> 'carrier'
)
GROUP BY ALL
