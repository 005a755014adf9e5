-- The warehouse's seven tables.
SELECT unnest(['create_events', 'delete_events', 'register_events', 'deregister_events', 'update_events',
    'vehicle_position_data', 'vehicle_operation_metadata']) AS table_name
