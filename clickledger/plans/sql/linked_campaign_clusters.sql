WITH RECURSIVE links AS (
    SELECT * FROM (SELECT job_id, campaign_id FROM tracking_events
                   UNION SELECT id, campaign_id FROM master_job)
    WHERE job_id IS NOT NULL AND campaign_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.campaign_id AS here, b.campaign_id AS there
    FROM links a JOIN links b USING (job_id)
), reachable AS (
    SELECT here AS campaign_id, there AS reached FROM neighbours
    UNION
    SELECT campaign_id, there FROM reachable JOIN neighbours ON here = reached
), members AS (
    SELECT campaign_id, min(reached) AS cluster_id FROM reachable GROUP BY campaign_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT campaign_id) AS cluster_campaigns,
           count(DISTINCT job_id) AS cluster_jobs
    FROM members JOIN links USING (campaign_id) GROUP BY cluster_id
)
SELECT * FROM members JOIN sizes USING (cluster_id)
