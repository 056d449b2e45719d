-- The stored logs in their declared types.
SELECT * EXCLUDE (origin, batch_id) FROM typed_versions WHERE origin = 'stored'
