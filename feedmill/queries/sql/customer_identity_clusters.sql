SELECT id, min(origin) AS cluster_id, count(*) AS cluster_size FROM account_distances GROUP BY id
