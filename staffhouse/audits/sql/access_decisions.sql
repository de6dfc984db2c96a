SELECT request_id, role_name, object_name, decision FROM {{requests}}
