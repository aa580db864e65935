WITH RECURSIVE chains AS (
    SELECT payment_year AS year_text, hcc_category AS severe, superseded_hcc_category AS mild
    FROM hcc_hierarchies
    WHERE hcc_category <> '' AND superseded_hcc_category <> ''
    UNION
    SELECT year_text, severe, superseded_hcc_category
    FROM chains
    JOIN hcc_hierarchies ON payment_year = year_text AND hcc_category = mild
    WHERE superseded_hcc_category <> ''
),
outranking AS (SELECT * FROM chains EXCEPT SELECT year_text, mild, severe FROM chains),
coded AS (
    SELECT DISTINCT beneficiary_id, year(claim_thru_date) AS year, cms_hcc_v28 AS category
    FROM diagnoses_with_hcc
),
superseded AS (
    SELECT DISTINCT own.*
    FROM coded AS own
    JOIN outranking ON year_text = own.year::VARCHAR AND mild = own.category
    JOIN coded AS other
        ON other.beneficiary_id = own.beneficiary_id
        AND other.year = own.year
        AND other.category = severe
),
losses AS (
    SELECT beneficiary_id, year AS payment_year, category, coalesce((
        SELECT max(try_cast(hcc_coefficient AS DECIMAL(38, 6)))
        FROM hcc_coefficients AS published
        WHERE published.payment_year = year::VARCHAR AND hcc_category = category
    ), 1) AS weight
    FROM superseded
),
rescored AS (
    SELECT
        beneficiary_id,
        payment_year,
        unique_hcc_count - count(category) AS kept_hcc_count,
        coalesce(string_agg(category, ', ' ORDER BY category), '') AS dropped_hccs,
        total_hcc_score AS score_before,
        risk_tier AS tier_before,
        total_hcc_score - coalesce(sum(weight), 0) AS score
    FROM annual_risk_scores
    LEFT JOIN losses USING (beneficiary_id, payment_year)
    GROUP BY beneficiary_id, payment_year, unique_hcc_count, total_hcc_score, risk_tier
)
SELECT
    * RENAME (score AS total_hcc_score),
    CASE
        WHEN score < 0.5 THEN 'low'
        WHEN score < 1.5 THEN 'medium'
        WHEN score < 3.0 THEN 'high'
        ELSE 'very_high'
    END AS risk_tier
FROM rescored
