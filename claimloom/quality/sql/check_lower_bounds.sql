SELECT
    'claim_cost_by_diagnosis' AS dataset,
    'allocated_claim_cost' AS column_name,
    count(*) AS rows_checked,
    count(*) FILTER (allocated_claim_cost < -1000000) AS failures,
    min(allocated_claim_cost)::DOUBLE AS lowest_value
FROM claim_cost_by_diagnosis
UNION ALL
SELECT
    'patient_risk_scores', 'total_hcc_score', count(*), count(*) FILTER (total_hcc_score < 0),
    min(total_hcc_score)
FROM patient_risk_scores
