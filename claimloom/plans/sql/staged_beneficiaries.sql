SELECT * EXCLUDE (version)
FROM typed_enrolment
QUALIFY row_number() OVER (PARTITION BY beneficiary_id ORDER BY version DESC) = 1
