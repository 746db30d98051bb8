SELECT id, hops, origin AS requester_id
FROM account_distances WHERE origin IN (SELECT id_key FROM request_lines)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hops, origin) = 1
