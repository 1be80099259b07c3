-- Findings of the five configuration rules over resources.
SELECT 'HIGH' AS severity, 'Public Storage' AS rule, resource_id, resource_type,
       printf('Storage bucket %s is open to public access', resource_id) AS reason
FROM resources WHERE resource_type = 'S3' AND public_access
UNION ALL
SELECT 'HIGH', 'Open SSH Port', resource_id, resource_type,
       printf('Instance %s has a public address and its lowest open port is 22 (SSH)', resource_id)
FROM resources WHERE resource_type = 'EC2' AND port_open = 22 AND public_access
UNION ALL
SELECT 'MEDIUM', 'Over-Privileged Role', resource_id, resource_type,
       printf('%s resource %s carries administrator privileges', resource_type, resource_id)
FROM resources WHERE iam_role = 'admin'
UNION ALL
SELECT 'MEDIUM', 'No Encryption', resource_id, resource_type,
       printf('%s resource %s stores data without encryption', resource_type, resource_id)
FROM resources WHERE NOT encryption
UNION ALL
SELECT 'LOW', 'Monitoring Disabled', resource_id, resource_type,
       printf('Instance %s runs without detailed monitoring', resource_id)
FROM resources WHERE resource_type = 'EC2' AND NOT monitoring_enabled
