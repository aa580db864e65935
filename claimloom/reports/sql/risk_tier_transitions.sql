SELECT *, beneficiaries / sum(beneficiaries) OVER (PARTITION BY from_year, from_tier) AS share
FROM (
    SELECT
        earlier.payment_year AS from_year,
        earlier.risk_tier AS from_tier,
        coalesce(later.risk_tier, 'deceased') AS to_tier,
        count(*) AS beneficiaries,
        avg(later.total_hcc_score - earlier.total_hcc_score) AS avg_score_change
    FROM annual_risk_scores AS earlier
    LEFT JOIN annual_risk_scores AS later
        ON later.beneficiary_id = earlier.beneficiary_id
        AND later.payment_year = earlier.payment_year + 1
    WHERE earlier.payment_year < 2010
    GROUP BY ALL
)
