SELECT
    *,
    dense_rank() OVER costliest AS cost_rank,
    sum(total_allocated_cost) OVER costliest AS cumulative_cost,
    cumulative_cost / nullif(sum(total_allocated_cost) OVER (), 0) AS cumulative_share,
    total_allocated_cost::DOUBLE >= quantile_cont(total_allocated_cost::DOUBLE, 0.9) OVER () - 1e-8
        AS is_high_cost
FROM (
    SELECT beneficiary_id, sum(cost) AS total_allocated_cost
    FROM diagnosis_facts
    WHERE beneficiary_id IS NOT NULL
    GROUP BY ALL
)
WINDOW costliest AS (ORDER BY total_allocated_cost DESC)
