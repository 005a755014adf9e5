-- The five event tables, one below the other.
SELECT 'create_events' AS table_name, * RENAME (operating_period_id AS id, created_at AS event_at) FROM create_events
UNION ALL BY NAME
SELECT 'delete_events' AS table_name, * RENAME (operating_period_id AS id, deleted_at AS event_at) FROM delete_events
UNION ALL BY NAME
SELECT 'register_events' AS table_name, * RENAME (vehicle_id AS id, registed_at AS event_at) FROM register_events
UNION ALL BY NAME
SELECT 'deregister_events' AS table_name, * RENAME (vehicle_id AS id, deregisted_at AS event_at) FROM deregister_events
UNION ALL BY NAME
SELECT 'update_events' AS table_name, * RENAME (vehicle_id AS id, updated_at AS event_at) FROM update_events
