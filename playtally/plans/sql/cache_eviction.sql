SELECT cache_key, cache_value, expires_at
FROM cache_entries
WHERE expires_at > (SELECT max(requested_at) FROM service_requests)
