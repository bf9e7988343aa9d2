-- The points at which facts are priced.
-- uses: last_exported_points
SELECT * FROM last_exported_points
