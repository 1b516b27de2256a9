-- The last valid line of each id, typed.
WITH lines AS (
    SELECT file_name, line_no, [nullif(x, '') FOR x IN string_split(line_text, ',')] AS f
    FROM legacy_fact_lines
), valid AS MATERIALIZED (
    SELECT * FROM lines
    WHERE len(f) = 16 AND f[1] IS NOT NULL
      AND len([x FOR x IN list_select(f, [1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14])
               IF NOT regexp_full_match(x, '-?[0-9]{1,18}')]) = 0
      AND len([x FOR x IN [f[12], f[15]]
               IF NOT regexp_full_match(x, '-?[0-9]{1,18}(\.[0-9]+)?')]) = 0
      AND (f[3] IS NULL OR regexp_full_match(f[3], '\d{4}-\d\d-\d\d')
                       AND TRY_CAST(f[3] AS DATE) >= DATE '0001-01-01')
      AND (f[4] IS NULL OR TRY_CAST(f[4] AS BIGINT) BETWEEN 0 AND 23)
)
SELECT f[1]::BIGINT AS id, f[2]::BIGINT AS job_id, f[3]::DATE AS dates, f[4]::INT AS hours,
       f[5]::BIGINT AS disqualified_application, f[6]::BIGINT AS qualified_application,
       f[7]::BIGINT AS conversion, f[8]::BIGINT AS company_id, f[9]::BIGINT AS group_id,
       f[10]::BIGINT AS campaign_id, f[11]::BIGINT AS publisher_id, f[12]::DOUBLE AS bid_set,
       f[13]::BIGINT AS clicks, f[14]::BIGINT AS impressions, f[15]::DOUBLE AS spend_hour,
       f[16] AS sources
FROM valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
