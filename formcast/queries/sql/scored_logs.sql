-- The stored rows, typed and scored.
SELECT * FROM scored_versions WHERE origin = 'stored'
