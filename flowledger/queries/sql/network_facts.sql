-- The facts from which the network is built.
-- uses: promoted_facts
SELECT * FROM promoted_facts
