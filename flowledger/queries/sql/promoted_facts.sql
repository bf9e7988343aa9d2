-- The facts that are trusted and priced.
-- uses: classified_facts
SELECT * FROM classified_facts WHERE quarantine_reason IS NULL
