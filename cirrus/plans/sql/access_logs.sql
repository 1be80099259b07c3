-- access_logs from raw activity records: one row per record naming a user and an address.
SELECT
  CASE
    WHEN regexp_matches(eventTime, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(regexp_replace(eventTime, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}).*$', '\1-\2-\3 \4:\5:\6') AS TIMESTAMP)
    WHEN regexp_matches(eventTime, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z?$')
      THEN try_cast(regexp_replace(eventTime, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z?$', '\1-\2-\3 \4:\5:\6') AS TIMESTAMP)
  END AS "timestamp",
  nullif(lower(regexp_replace(userIdentity.userName, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')), '') AS "user",
  nullif(regexp_replace(sourceIPAddress, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '') AS ip_address,
  coalesce(eventName, 'unknown') AS action,
  coalesce(
    nullif(requestParameters.bucketName, ''),
    nullif(requestParameters.instanceId, ''),
    nullif(requestParameters.roleName, ''),
    nullif(requestParameters.userName, ''),
    nullif(requestParameters.instancesSet.items[1].instanceId, ''),
    'unknown') AS resource_id,
  CASE WHEN coalesce(errorCode, '') <> '' OR lower(coalesce(responseElements.ConsoleLogin, '')) = 'failure'
    THEN 'fail' ELSE 'success' END AS status
FROM trail_events
WHERE coalesce(userIdentity.userName, '') <> '' AND coalesce(sourceIPAddress, '') <> ''
