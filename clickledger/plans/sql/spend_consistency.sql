SELECT origin, id, job_id, dates, hours, bid_set, clicks, spend_hour,
       spend_hour - bid_set * clicks AS gap, bid_count < clicks AS missing_bids
FROM (SELECT 'log' AS origin, * FROM current_facts
      UNION ALL BY NAME SELECT 'legacy' AS origin, * FROM legacy_facts)
WHERE abs(gap) > 0.005::DOUBLE * clicks + 0.000001
