-- Level by level: the holders of each frequent set are extended by one later category.
WITH RECURSIVE holdings AS (
    SELECT *, count(DISTINCT beneficiary_id) OVER () AS population FROM category_counts
),
holders (beneficiary_id, population, members) AS (
    SELECT DISTINCT beneficiary_id, population, []::VARCHAR[] FROM holdings
    UNION ALL
    SELECT beneficiary_id, population, members || [hcc_category]
    FROM holders
    JOIN holdings USING (beneficiary_id, population)
    WHERE hcc_category > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, hcc_category) >= greatest(0.005 * population, 5)
)
SELECT
    array_to_string(members, ', ') AS hcc_set,
    len(members)::INTEGER AS set_size,
    count(*) AS beneficiaries,
    count(*) / population AS support
FROM holders
WHERE members <> []
GROUP BY members, population
