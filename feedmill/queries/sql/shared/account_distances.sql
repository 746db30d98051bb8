-- The least number of links between any two ids that shared addresses connect.
WITH RECURSIVE uses AS (
    SELECT id, email FROM known_identities
    WHERE NOT anonymized AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?')
    QUALIFY count(*) OVER (PARTITION BY email) <= 10
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM uses a JOIN uses b USING (email) WHERE a.id <> b.id),
rings(origin, hops, ring, seen) AS (
    SELECT DISTINCT id, 0, [id], [id] FROM known_identities
    UNION ALL
    SELECT origin, hops + 1, list(DISTINCT other), seen || list(DISTINCT other)
    FROM (SELECT origin, hops, seen, unnest(ring) AS id FROM rings) JOIN links USING (id)
    WHERE NOT list_contains(seen, other)
    GROUP BY origin, hops, seen
)
SELECT origin, unnest(ring) AS id, hops FROM rings
