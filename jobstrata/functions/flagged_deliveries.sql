-- Silver with one flag per core skill.
SELECT *,
       regexp_matches(description, '(^|[^\p{L}\p{Nd}_])(?i:Python)($|[^\p{L}\p{Nd}_])') AS requires_python,
       regexp_matches(description, '(^|[^\p{L}\p{Nd}_])(?i:SQL)($|[^\p{L}\p{Nd}_])') AS requires_sql,
       regexp_matches(description, '(^|[^\p{L}\p{Nd}_])(?i:Java)($|[^\p{L}\p{Nd}_])') AS requires_java,
       regexp_matches(description, '(^|[^\p{L}\p{Nd}_])(?i:Spark)($|[^\p{L}\p{Nd}_])') AS requires_spark,
       regexp_matches(description, '(^|[^\p{L}\p{Nd}_])(?i:AWS)($|[^\p{L}\p{Nd}_])') AS requires_aws
FROM silver_jobs
