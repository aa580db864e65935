-- DuckDB divides decimals as doubles, so shares are worked out in whole millionths.
SELECT
    *,
    count(*) OVER (PARTITION BY claim_pk) AS diagnosis_count_in_claim,
    (
        sign(claim_payment_amount)
        * ((abs(claim_payment_amount)::HUGEINT * 2000000 // diagnosis_count_in_claim + 1) // 2)
    )::DECIMAL(38, 0) * 0.000001 AS allocated_claim_cost,
    coalesce(allocated_claim_cost, 0) AS cost,
    coalesce(ccsr_category_1, 'UNMAPPED') AS ccsr_category,
    date_trunc('month', claim_thru_date)::DATE AS service_month
FROM diagnoses_with_hcc
