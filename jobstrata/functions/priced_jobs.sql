-- The Gold rows with a usable salary, with their currency and pay.
SELECT *, upper(trim(salary_currency, ' ')) AS currency, (salary_min::DOUBLE + salary_max::DOUBLE) / 2 AS pay
FROM jobs_gold
WHERE salary_min > 0 AND salary_min <= salary_max AND trim(salary_currency, ' ') <> ''
