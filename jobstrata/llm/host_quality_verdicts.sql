WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(len(words) - 2)) AS place,
               unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS three_words
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, place + unnest(range(3)) AS word FROM repeated_windows)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           n_symbols > 0.1::DOUBLE * n_words OR len(regexp_extract_all(body, '[A-Z]')) > 0.6::DOUBLE * word_chars
               OR 2 * n_dup_lines > len(lines) OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS style_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source AS host, count(*) AS n_docs, count_if(base_failed OR style_failed) AS n_failed
    FROM measured
    GROUP BY source
), prior AS (
    SELECT avg(n_failed / n_docs) AS mean, avg(1 / n_docs) AS noise,
           (var_samp(n_failed / n_docs) / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
           CASE WHEN correlation IS NULL THEN 2 ELSE greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) END AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate,
           CASE WHEN host_failure_rate > 0.6 THEN 'blocked' WHEN host_failure_rate < 0.02 THEN 'trusted'
                ELSE 'screened' END AS host_verdict
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND (host_verdict = 'trusted' OR host_verdict = 'screened' AND NOT style_failed) AS kept,
       style_failed, host_failure_rate, host_verdict
FROM measured JOIN verdicts ON source IS NOT DISTINCT FROM host
