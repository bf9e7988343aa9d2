-- One exported point per currency and start: the one exported last.
-- uses: core_exchange_rate
SELECT * FROM core_exchange_rate
QUALIFY row_number() OVER (PARTITION BY currency, valid_from_ms ORDER BY doc_id DESC, point_no DESC) = 1
