-- The global feed with exact missing-value tokens turned into NULL.
SELECT posting_id, CASE WHEN job_title IN ('', 'NA', 'N/A', 'n/a', 'NaN', '-NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE job_title END AS job_title, CASE WHEN company IN ('', 'NA', 'N/A', 'n/a', 'NaN', '-NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE company END AS company, CASE WHEN location IN ('', 'NA', 'N/A', 'n/a', 'NaN', '-NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE location END AS location, CASE WHEN description IN ('', 'NA', 'N/A', 'n/a', 'NaN', '-NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE description END AS description, CASE WHEN skills IN ('', 'NA', 'N/A', 'n/a', 'NaN', '-NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE skills END AS skills, skill_count
FROM global_postings
