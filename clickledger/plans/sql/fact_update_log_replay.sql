WITH arrivals AS (
    SELECT *, make_timestamp(epoch_us(msg_time) // 10000000 * 10000000) AS arrival
    FROM decoded_messages
), triggers AS (
    SELECT DISTINCT arrival AS trigger_start,
           (dates, hours, job_id, campaign_id, group_id, publisher_id) AS hour_key
    FROM arrivals
)
SELECT dates, hours, job_id, campaign_id, group_id, publisher_id, trigger_start,
       count(DISTINCT arrival) AS version_no,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application,
       sum(click_bid)::DOUBLE AS spend_hour,
       sign(sum(click_bid))
           * ((200 * abs(sum(click_bid)) + count(click_bid)) // (2 * count(click_bid))) / 100
           AS bid_set
FROM arrivals JOIN triggers
  ON hour_key IS NOT DISTINCT FROM (dates, hours, job_id, campaign_id, group_id, publisher_id)
 AND arrival <= trigger_start
GROUP BY ALL
