-- Users whose sign-ins show 2 distinct addresses within [t, t + 1800 s]; earliest such window.
WITH logins AS (
  SELECT DISTINCT "user", epoch("timestamp")::BIGINT AS s, ip_address AS ip FROM access_logs
  WHERE action = 'ConsoleLogin' AND "user" IS NOT NULL AND "timestamp" IS NOT NULL AND ip_address IS NOT NULL
), anchors AS (
  SELECT DISTINCT "user", s FROM logins
), windows AS (
  SELECT a."user", a.s, list_sort(list(DISTINCT b.ip)) AS ips
  FROM anchors a JOIN logins b ON a."user" = b."user" AND b.s BETWEEN a.s AND a.s + 1800
  GROUP BY a."user", a.s HAVING count(DISTINCT b.ip) >= 2
), earliest AS (
  SELECT "user", arg_min(ips, s) AS ips FROM windows GROUP BY "user"
)
SELECT 'HIGH' AS severity, 'Suspicious IP Behaviour' AS rule, 'user:' || "user" AS resource_id,
       len(ips)::BIGINT AS ip_count, array_to_string(ips, ', ') AS ips,
       printf('User %s signed in from %d distinct addresses within %s minutes: %s', "user", len(ips), '30', array_to_string(ips, ', ')) AS reason
FROM earliest
