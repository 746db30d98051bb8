SELECT id, first_name, last_name, email, anonymized, loaded_date FROM final_master
