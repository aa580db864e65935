WITH listed AS (
    SELECT beneficiary_id, cost, list_distinct(list_filter(
        [ccsr_category_1, ccsr_category_2, ccsr_category_3, ccsr_category_4, ccsr_category_5,
            ccsr_category_6],
        lambda category: trim(category, ' ') <> ''
    )) AS categories
    FROM diagnosis_facts
)
SELECT
    ccsr_category,
    count(*) AS diagnosis_rows,
    count(DISTINCT beneficiary_id) AS beneficiaries,
    sum(cost) AS touched_cost,
    sum(
        sign(cost) * (((abs(cost) * 2000000)::HUGEINT // greatest(len(categories), 1) + 1) // 2)
    )::DECIMAL(38, 0) * 0.000001 AS split_cost
FROM (SELECT *, unnest(if(categories = [], ['UNMAPPED'], categories)) AS ccsr_category FROM listed)
GROUP BY ALL
