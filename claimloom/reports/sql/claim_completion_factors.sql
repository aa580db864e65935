WITH kept AS (
    SELECT
        claim_type,
        date_trunc('month', claim_thru_date)::DATE AS service_month,
        coalesce(claim_payment_amount, 0) AS paid,
        (
            SELECT min(try_strptime(received_dt, '%Y%m%d'))
            FROM claim_receipts AS receipt
            WHERE receipt.claim_type = claim.claim_type
                AND receipt.desynpuf_id IS NOT DISTINCT FROM claim.desynpuf_id
                AND receipt.clm_id IS NOT DISTINCT FROM claim.clm_id
                AND regexp_full_match(received_dt, '[0-9]{8}') AND received_dt >= '0001'
        ) AS received,
        date_diff('month', service_month, DATE '2010-12-31')::INTEGER AS age_months
    FROM staged_claims AS claim
    WHERE claim_type <> 'carrier' AND claim_thru_date <= '2010-12-31'
),
arrived AS (
    SELECT *, greatest(date_diff('month', service_month, received), 0) AS lag
    FROM kept
    WHERE received <= '2010-12-31'
),
ratios AS (
    SELECT
        claim_type,
        k,
        sum(paid) FILTER (lag <= k) AS earlier,
        sum(paid) FILTER (lag <= k + 1) AS later
    FROM (SELECT *, unnest(range(age_months)) AS k FROM arrived)
    GROUP BY ALL
),
months AS (
    SELECT claim_type, service_month, age_months, count(*) AS claims, sum(paid) AS paid_to_date
    FROM arrived
    GROUP BY ALL
),
factors AS (
    SELECT *, 1 / (
        SELECT coalesce(product(later::DOUBLE / earlier), 1)
        FROM ratios
        WHERE ratios.claim_type = months.claim_type AND k >= age_months AND earlier > 0 AND later > 0
    ) AS completion_factor
    FROM months
)
SELECT *, paid_to_date / completion_factor - paid_to_date AS outstanding_cost FROM factors
