WITH adverts AS (
    SELECT id, {{iso_instant}} AS created,
           regexp_replace(lower(doc ->> '$.company.display_name'), '[^\p{L}\p{Nd}]', '', 'g') AS company,
           regexp_replace(lower(doc ->> '$.title'), '[^\p{L}\p{Nd}]', '', 'g') AS title
    FROM (SELECT *, doc ->> '$.created' AS published FROM {{latest_adverts}})
), jobs AS (
    SELECT id, published,
           nullif(regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS company,
           nullif(regexp_replace(lower(job_title), '[^\p{L}\p{Nd}]', '', 'g'), '') AS title
    FROM jobs_gold
)
SELECT a.id AS advert_id, j.id AS job_id, abs(epoch_us(j.published) - epoch_us(a.created)) // 1000000 AS gap_seconds
FROM adverts a
LEFT JOIN jobs j
  ON j.company = a.company AND j.title = a.title
 AND j.published BETWEEN a.created - INTERVAL 72 HOURS AND a.created + INTERVAL 72 HOURS
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY abs(epoch_us(j.published) - epoch_us(a.created)), j.id) = 1
