SELECT
    *,
    total_allocated_cost / diagnosis_rows AS avg_allocated_cost,
    quantile_cont(total_allocated_cost::DOUBLE, 0.9) OVER () AS high_cost_cutoff,
    total_allocated_cost::DOUBLE >= high_cost_cutoff - 1e-8 AS is_high_cost,
    (dense_rank() OVER (ORDER BY -total_allocated_cost))::INTEGER AS cost_rank
FROM (
    SELECT
        ifnull(mapped_icd10_code, diagnosis_code) AS diagnosis_code,
        count(*) AS diagnosis_rows,
        count(DISTINCT beneficiary_id) AS beneficiaries,
        count(DISTINCT claim_pk) AS claims,
        sum(cost) AS total_allocated_cost
    FROM diagnosis_facts
    GROUP BY 1
)
