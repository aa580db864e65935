WITH attributed AS (
    SELECT beneficiary_id, year(claim_thru_date) AS payment_year, prf_physn_npi_1 AS physician_id
    FROM staged_claims
    WHERE claim_type = 'carrier' AND prf_physn_npi_1 <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY beneficiary_id, payment_year
        ORDER BY count(*) DESC, max(claim_thru_date) DESC, physician_id
    ) = 1
),
costs AS (
    SELECT beneficiary_id, year(claim_thru_date) AS payment_year, sum(claim_payment_amount) AS paid
    FROM staged_claims
    GROUP BY ALL
),
panels AS (
    SELECT
        payment_year,
        physician_id,
        count(*) AS beneficiaries,
        sum(total_hcc_score) AS total_risk_score,
        coalesce(sum(paid), 0) AS actual_cost
    FROM annual_risk_scores
    LEFT JOIN attributed USING (beneficiary_id, payment_year)
    LEFT JOIN costs USING (beneficiary_id, payment_year)
    GROUP BY ALL
)
SELECT
    *,
    (sum(actual_cost) OVER same_year)::DOUBLE * total_risk_score
        / nullif(sum(total_risk_score) OVER same_year, 0) AS expected_cost,
    actual_cost / nullif(expected_cost, 0) AS cost_ratio
FROM panels
WINDOW same_year AS (PARTITION BY payment_year)
