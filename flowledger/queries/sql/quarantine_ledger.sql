-- Live rows by outcome.
-- uses: classified_facts
SELECT stream, outcome, sum(n)::BIGINT AS row_count, sum(n) / sum(sum(n)) OVER (PARTITION BY stream) AS share
FROM (SELECT stream, coalesce(quarantine_reason, 'promoted') AS outcome, 1 AS n FROM classified_facts
      UNION ALL SELECT stream, 'dropped_copy', copies - 1 FROM classified_facts WHERE copies > 1)
GROUP BY stream, outcome
