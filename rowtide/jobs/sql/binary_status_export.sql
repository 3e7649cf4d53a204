SELECT production_id, printf('%08X', production_status_id) AS status_hex, production_status_id FROM production_line
