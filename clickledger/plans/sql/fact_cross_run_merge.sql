SELECT job_id, dates, hours, sum(disqualified_application)::BIGINT AS disqualified_application,
       sum(qualified_application)::BIGINT AS qualified_application,
       sum(conversion)::BIGINT AS conversion,
       arg_max(company_id, run_id) FILTER (company_id IS NOT NULL) AS company_id,
       group_id, campaign_id, publisher_id,
       sign(sum(bid_sum))
           * ((200 * abs(sum(bid_sum)) + sum(bid_count)) // nullif(2 * sum(bid_count), 0)) / 100
           AS bid_set,
       sum(clicks)::BIGINT AS clicks,
       CASE WHEN sum(bid_count) <> 0 THEN sum(bid_sum)::DOUBLE END AS spend_hour, count(*) AS runs
FROM current_facts GROUP BY ALL
