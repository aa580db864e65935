WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY hcc_category) AS holders FROM category_counts
)
SELECT
    a.hcc_category AS hcc_a,
    b.hcc_category AS hcc_b,
    a.holders AS beneficiaries_a,
    b.holders AS beneficiaries_b,
    count(*) AS beneficiaries_both,
    count(*) * (SELECT count(DISTINCT beneficiary_id) FROM counted)
        / (a.holders * b.holders) AS lift
FROM counted AS a
JOIN counted AS b ON a.beneficiary_id = b.beneficiary_id AND a.hcc_category < b.hcc_category
GROUP BY 1, 2, 3, 4
