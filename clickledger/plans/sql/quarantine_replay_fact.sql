WITH states AS (
    SELECT false AS repaired, custom_track, bid, job_id, campaign_id, group_id, publisher_id,
           event_time
    FROM decoded_messages
    UNION ALL
    SELECT true, custom_track, coalesce(r.bid, m.bid), coalesce(r.job_id, m.job_id),
           coalesce(r.campaign_id, m.campaign_id), coalesce(r.group_id, m.group_id),
           coalesce(r.publisher_id, m.publisher_id), coalesce(r.event_time, m.event_time)
    FROM decoded_messages m LEFT JOIN repaired_messages r USING (msg_partition, msg_offset)
)
SELECT event_time::DATE AS dates, hour(event_time)::INT AS hours,
       job_id, campaign_id, group_id, publisher_id,
       count(*) FILTER (NOT repaired) AS messages_before,
       count(*) FILTER (repaired) AS messages_after,
       coalesce(sum(bid) FILTER (NOT repaired AND custom_track = 'click'), 0)::DOUBLE
           AS spend_before,
       coalesce(sum(bid) FILTER (repaired AND custom_track = 'click'), 0)::DOUBLE AS spend_after,
       count(*) FILTER (repaired AND custom_track = 'click') AS clicks,
       count(*) FILTER (repaired AND custom_track = 'conversion') AS conversion,
       count(*) FILTER (repaired AND custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (repaired AND custom_track = 'unqualified') AS disqualified_application
FROM states
WHERE job_id IS NOT NULL AND event_time IS NOT NULL
  AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL
