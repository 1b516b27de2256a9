SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
       count(*) FILTER (overdue) AS overdue_messages,
       count(*) FILTER (custom_track = 'click' AND NOT overdue) AS clicks_at_close,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion' AND NOT overdue) AS conversions_at_close,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       coalesce(sum(click_bid) FILTER (NOT overdue), 0)::DOUBLE AS spend_at_close,
       coalesce(sum(click_bid), 0)::DOUBLE AS spend, max(msg_time) AS last_arrival
FROM (SELECT *, msg_time > date_trunc('hour', event_time) + INTERVAL 70 MINUTES AS overdue
      FROM decoded_messages WHERE event_time IS NOT NULL)
GROUP BY ALL HAVING overdue_messages > 0
