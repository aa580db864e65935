SELECT
    *,
    coalesce(sum(total_allocated_cost) OVER (
        PARTITION BY ccsr_category ORDER BY service_month
        RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0) AS previous_month_cost,
    sum(total_allocated_cost) OVER (
        PARTITION BY ccsr_category ORDER BY service_month RANGE INTERVAL 11 MONTH PRECEDING
    ) AS trailing_12_month_cost
FROM (
    SELECT
        ccsr_category, service_month,
        count(DISTINCT claim_pk) AS claims,
        count(DISTINCT beneficiary_id) AS beneficiaries,
        sum(cost) AS total_allocated_cost
    FROM diagnosis_facts
    WHERE service_month IS NOT NULL
    GROUP BY ALL
)
