SELECT
    scenario,
    tier AS risk_tier,
    count(total_hcc_score) AS beneficiaries,
    count(*) FILTER (scores.risk_tier <> tier) AS moved_in
FROM (
    SELECT
        scenario,
        unnest(['low', 'medium', 'high', 'very_high']) AS tier,
        unnest([-1] || thresholds) AS lowest,
        unnest(thresholds || [1000000]) AS below
    FROM (
        VALUES ('default', [0.5, 1.5, 3.0]), ('strict', [0.25, 1.1, 2.0]),
            ('lenient', [1.1, 2.5, 5.0])
    ) AS scenarios (scenario, thresholds)
)
LEFT JOIN patient_risk_scores AS scores
    ON total_hcc_score::DECIMAL(9, 2) >= lowest AND total_hcc_score::DECIMAL(9, 2) < below
GROUP BY scenario, tier
