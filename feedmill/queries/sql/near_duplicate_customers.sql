-- DuckDB counts edits in bytes, so each character of a pair is first given a one-byte code.
WITH people AS (
    SELECT id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS surname,
           lower(trim(email, ' ')) AS address
    FROM upsert_customers WHERE NOT anonymized AND given <> '' AND surname <> '' AND address <> ''
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, string_split(a.address, '') AS x, string_split(b.address, '') AS y,
           list_distinct(x || y) AS alphabet
    FROM people a JOIN people b USING (given, surname) WHERE a.id < b.id
)
SELECT id_a, id_b,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INT AS distance
FROM pairs WHERE distance <= 2
