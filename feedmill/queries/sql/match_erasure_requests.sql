SELECT source_file, line_no, id, if(count(*) = 2, 'both', any_value(way)) AS matched_by
FROM (SELECT source_file, line_no, id, 'id' AS way FROM request_lines JOIN stored_customers ON id = id_key
      UNION ALL
      SELECT source_file, line_no, id, 'email' FROM request_lines JOIN stored_customers s ON s.email = email_key)
GROUP BY source_file, line_no, id
