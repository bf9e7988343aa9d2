-- The window that the accepted rate documents declare.
-- uses: classified_documents
SELECT min((body ->> '$.meta.coverage.fromEpochMs')::BIGINT) AS from_ms,
       max((body ->> '$.meta.coverage.tillEpochMs')::BIGINT) AS till_ms
FROM classified_documents WHERE source = 'rates'
