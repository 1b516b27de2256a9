WITH verdicts AS (
    SELECT * FROM click_verdicts
    QUALIFY row_number() OVER (PARTITION BY job_id, publisher_id, dates ORDER BY id DESC) = 1
), clicks AS (
    SELECT publisher_id, dates, bid,
           CASE WHEN create_time IS NOT NULL AND row_number() OVER (
                    PARTITION BY create_time, bid, campaign_id, group_id, job_id, publisher_id, ts
                ) > 1 THEN 'copy'
                WHEN verdict = 'invalid' THEN 'disputed' ELSE 'payable' END AS kind
    FROM timed_events LEFT JOIN verdicts USING (job_id, publisher_id, dates)
    WHERE custom_track = 'click'
), invoices AS (
    SELECT publisher_id, billing_month AS dates, billed_clicks, billed_amount, 'invoice' AS kind
    FROM publisher_invoices
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY id DESC) = 1
), months AS (
    SELECT publisher_id, date_trunc('month', dates)::DATE AS billing_month,
           count(*) FILTER (kind = 'invoice') AS invoices,
           coalesce(sum(billed_clicks), 0)::BIGINT AS billed_clicks,
           coalesce(sum(billed_amount), 0)::BIGINT AS billed_amount,
           count(*) FILTER (kind = 'copy') AS copy_clicks,
           count(*) FILTER (kind = 'disputed') AS disputed_clicks,
           count(*) FILTER (kind = 'payable') AS payable_clicks,
           coalesce(sum(bid) FILTER (kind = 'copy'), 0)::BIGINT AS copy_spend,
           coalesce(sum(bid) FILTER (kind = 'disputed'), 0)::BIGINT AS disputed_spend,
           coalesce(sum(bid) FILTER (kind = 'payable'), 0)::BIGINT AS payable_spend
    FROM (SELECT * FROM clicks UNION ALL BY NAME SELECT * FROM invoices)
    WHERE publisher_id IS NOT NULL AND dates IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, billed_amount - payable_spend AS difference,
       CASE WHEN invoices = 0 THEN 'no_invoice' WHEN difference > 0 THEN 'overbilled'
            WHEN difference = 0 THEN 'match' ELSE 'underbilled' END AS status
FROM months
