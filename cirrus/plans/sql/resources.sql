-- resources: the latest snapshot of each inventory table, flattened.
SELECT
  coalesce(BucketId, 'unknown') AS resource_id, 'S3' AS resource_type,
  NOT coalesce(PublicAccessBlockConfiguration.BlockPublicAcls AND PublicAccessBlockConfiguration.RestrictPublicBuckets, false) AS public_access,
  CAST(NULL AS INTEGER) AS port_open, 'read-only' AS iam_role,
  coalesce(len(ServerSideEncryptionConfiguration.Rules) > 0, false) AS encryption,
  CAST(NULL AS BOOLEAN) AS monitoring_enabled
FROM bucket_inventory WHERE snapshot_at = (SELECT max(snapshot_at) FROM bucket_inventory)
UNION ALL
SELECT
  coalesce(InstanceId, 'unknown'), 'EC2',
  coalesce(PublicIpAddress <> '', false),
  (SELECT min(p.FromPort) FROM (SELECT unnest(g.IpPermissions) AS p FROM (SELECT unnest(SecurityGroups) AS g))),
  CASE WHEN lower(coalesce(IamInstanceProfile.Arn, '')) LIKE '%admin%' THEN 'admin'
       WHEN lower(coalesce(IamInstanceProfile.Arn, '')) LIKE '%read%' THEN 'read-only' ELSE 'user' END,
  coalesce(BlockDeviceMappings[1].Ebs.Encrypted, false),
  coalesce(lower(Monitoring.State) = 'enabled', false)
FROM instance_inventory WHERE snapshot_at = (SELECT max(snapshot_at) FROM instance_inventory)
UNION ALL
SELECT
  coalesce(RoleId, 'unknown'), 'IAM', false, CAST(NULL AS INTEGER),
  CASE
    WHEN list_bool_or(list_transform(CASE WHEN len(AttachedPolicies) > 0 THEN AttachedPolicies ELSE InlinePolicies END,
         lambda p: coalesce(p.PolicyArn IN ('arn:aws:iam::aws:policy/AdministratorAccess', 'arn:aws:iam::aws:policy/PowerUserAccess'), false))) THEN 'admin'
    WHEN list_bool_or(list_transform(CASE WHEN len(AttachedPolicies) > 0 THEN AttachedPolicies ELSE InlinePolicies END,
         lambda p: coalesce(p.PolicyArn IN ('arn:aws:iam::aws:policy/ReadOnlyAccess', 'arn:aws:iam::aws:policy/AmazonS3ReadOnlyAccess',
                                       'arn:aws:iam::aws:policy/CloudWatchReadOnlyAccess'), false))) THEN 'read-only'
    ELSE 'user' END,
  true, CAST(NULL AS BOOLEAN)
FROM role_inventory WHERE snapshot_at = (SELECT max(snapshot_at) FROM role_inventory)
