-- What every path of a file or a message says about its date and hour.
WITH segments AS (
    SELECT source_file, string_split(replace(source_file, '\', '/'), '/') AS parts,
           substr([p FOR p IN parts IF starts_with(p, 'date=')][1], 6) AS d,
           substr([p FOR p IN parts IF starts_with(p, 'hour=')][1], 6) AS h,
           regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) >= DATE '0001-01-01'
               AND regexp_full_match(h, '[0-9]{1,2}') AND try_cast(h AS INT) < 24 AS dated
    FROM (SELECT source_file FROM raw_lines UNION SELECT f['/_source_file'].key FROM raw_messages
         JOIN json_records USING (line_text))
    WHERE source_file IS NOT NULL
)
SELECT source_file, split_part(parts[-1], '.', 1) AS file_stem,
       if(dated, try_cast(d AS DATE), NULL) AS feed_date, if(dated, try_cast(h AS INT), NULL) AS feed_hour,
       length(h) AS hour_width,
       if(d IS NULL OR h IS NULL, 'unknown', d) AS date_folder,
       CASE WHEN d IS NULL OR h IS NULL THEN 'unknown' WHEN regexp_full_match(h, '[0-9]') THEN '0' || h
            ELSE h END AS hour_folder
FROM segments
