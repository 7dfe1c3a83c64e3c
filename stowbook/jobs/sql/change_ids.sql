SELECT change_no, entity, status FROM judged_id_changes
