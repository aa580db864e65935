SELECT cms_hcc_v28 AS hcc_category, NULL::DOUBLE AS hcc_coefficient
FROM staged_hcc_mappings
WHERE cms_hcc_v28 <> ''
GROUP BY cms_hcc_v28
