SELECT row_number() OVER (ORDER BY spend DESC NULLS LAST, publisher_id NULLS LAST)::INT
           AS spend_rank,
       publisher_id, spend
FROM (SELECT publisher_id, sum(spend_hour) AS spend FROM current_facts GROUP BY publisher_id)
QUALIFY spend_rank <= 10
