SELECT
    dataset, column_name,
    len(entries) AS rows_checked,
    coalesce(len([copies FOR copies IN map_values(list_histogram(entries)) IF copies > 1]), 0)
        AS failures
FROM tested_values
WHERE column_name = key_column
