SELECT *, total_cost / nullif(sum(total_cost) OVER (), 0) AS cost_share
FROM (
    SELECT
        risk_tier,
        count(*) AS beneficiaries,
        sum(spent) AS total_cost,
        avg(spent) AS avg_cost,
        quantile_cont(spent::DOUBLE, 0.5) AS median_cost,
        quantile_cont(spent::DOUBLE, 0.9) AS p90_cost
    FROM (
        SELECT beneficiary_id, risk_tier, coalesce(sum(cost), 0) AS spent
        FROM patient_risk_scores
        LEFT JOIN diagnosis_facts USING (beneficiary_id)
        GROUP BY ALL
    )
    GROUP BY ALL
)
