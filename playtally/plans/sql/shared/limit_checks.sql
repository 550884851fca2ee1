SELECT DISTINCT * FROM service_requests WHERE endpoint = 'restriction' AND game_id IS NOT NULL
