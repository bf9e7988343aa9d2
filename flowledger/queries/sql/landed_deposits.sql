-- The deposits from which the warehouse is built.
SELECT * FROM deposits
