WITH member_months AS (
    SELECT *
    FROM (
        SELECT
            beneficiary_id, risk_tier, person.birth_date, death_date,
            unnest(range(DATE '2008-01-01', DATE '2011-01-01', INTERVAL 1 MONTH))::DATE
                AS service_month
        FROM staged_beneficiaries AS person
        JOIN patient_risk_scores USING (beneficiary_id)
    )
    WHERE coalesce(birth_date <= last_day(service_month), true)
        AND coalesce(death_date >= service_month, true)
),
payments AS (
    SELECT
        beneficiary_id,
        date_trunc('month', claim_thru_date)::DATE AS service_month,
        sum(claim_payment_amount) AS paid
    FROM staged_claims
    GROUP BY ALL
)
SELECT
    service_month, risk_tier,
    count(*) AS members,
    coalesce(sum(paid), 0) AS total_payment,
    total_payment / members AS payment_per_member
FROM member_months
LEFT JOIN payments USING (beneficiary_id, service_month)
GROUP BY service_month, risk_tier
