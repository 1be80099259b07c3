-- Users with at least 5 failures within [t, t + 300 s] of some failure, by self-join.
WITH fails AS (
  SELECT "user", epoch("timestamp")::BIGINT AS s FROM access_logs WHERE status = 'fail' AND "user" IS NOT NULL
), timed AS (
  SELECT "user", s, row_number() OVER () AS id FROM fails WHERE s IS NOT NULL
), hits AS (
  SELECT DISTINCT a."user" FROM timed a JOIN timed b ON a."user" = b."user" AND b.s BETWEEN a.s AND a.s + 300
  GROUP BY a."user", a.id HAVING count(*) >= 5
), totals AS (
  SELECT "user", count(*) AS total_failures FROM fails GROUP BY "user"
)
SELECT 'HIGH' AS severity, 'Brute Force Attempt' AS rule, 'user:' || t."user" AS resource_id, t.total_failures,
       printf('User %s has %d failed calls in total, with at least %d of them within %s minutes', t."user", t.total_failures, 5, '5') AS reason
FROM totals t JOIN hits h ON t."user" = h."user"
