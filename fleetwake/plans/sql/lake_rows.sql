-- The raw lake with one column per payload value.
SELECT date, event, event_on, event_at, organization_id, data.id, data.start, data.finish,
    data.location.lat, data.location.lng, data.location."at" AS location_at
FROM raw_events
