WITH visits AS (
    SELECT *, claim_from_date AS began, greatest(claim_from_date, claim_thru_date) AS ended
    FROM diagnosis_facts
    WHERE beneficiary_id IS NOT NULL AND began IS NOT NULL AND trim(ccsr_category_1, ' ') <> ''
),
marked AS (
    SELECT *, began - max(ended) OVER (
        PARTITION BY beneficiary_id, ccsr_category ORDER BY began
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) > 30 AS after_gap
    FROM visits
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY beneficiary_id, ccsr_category ORDER BY began
    ) AS episode
    FROM marked
)
SELECT
    beneficiary_id, ccsr_category,
    min(began) AS episode_start,
    max(ended) AS episode_end,
    count(DISTINCT claim_pk) AS claims,
    sum(cost) AS total_allocated_cost
FROM numbered
GROUP BY beneficiary_id, ccsr_category, episode
