-- Days on which the administrator account made at least 5 calls.
SELECT 'MEDIUM' AS severity, 'Admin Overuse' AS rule, 'user:admin' AS resource_id,
       CAST("timestamp" AS DATE) AS activity_date, count(*) AS event_count,
       printf('Administrator account made %d calls on %s', count(*), strftime(CAST("timestamp" AS DATE), '%Y-%m-%d')) AS reason
FROM access_logs WHERE "user" = 'admin' AND "timestamp" IS NOT NULL
GROUP BY CAST("timestamp" AS DATE) HAVING count(*) >= 5
