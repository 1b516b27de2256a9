SELECT dates, hours, sum(clicks)::BIGINT AS clicks FROM current_facts GROUP BY dates, hours
