WITH adverts AS (
    SELECT [name FOR name IN json_extract_string(doc, '$.location.area[*]') IF name IS NOT NULL] AS area,
           doc ->> '$.company.display_name' AS company_name,
           try_cast((doc -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((doc -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM {{latest_adverts}}
)
SELECT level::INTEGER AS depth, array_to_string(area[:level], ' > ') AS area_path,
       count(*) AS advert_count, count(DISTINCT company_name) AS company_count,
       avg(latitude) FILTER (longitude IS NOT NULL) AS mean_latitude,
       avg(longitude) FILTER (latitude IS NOT NULL) AS mean_longitude
FROM (SELECT *, generate_subscripts(area, 1) AS level FROM adverts)
GROUP BY 1, 2
