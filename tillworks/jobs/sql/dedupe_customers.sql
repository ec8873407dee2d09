-- Each customer's first row, with typed dates.
SELECT * EXCLUDE (file_row)
         REPLACE (try_cast(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_of_birth,
                  try_cast(regexp_extract(registration_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS registration_date)
FROM first_customers
