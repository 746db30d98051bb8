SELECT source_file, date_folder, hour_folder FROM source_paths
