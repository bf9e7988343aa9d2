-- Rows per value of each categorical column.
-- uses: raw_facts, core_company
SELECT table_name, column_name, column_value, count(*) AS row_count
FROM (SELECT stream || 's' AS table_name, tx_currency, booking_entity, scheme, transaction_type, fee_currency, fee_type,
             fee_detail
      FROM raw_facts
      UNION ALL BY NAME SELECT 'companies' AS table_name, status, vertical FROM core_company)
UNPIVOT (column_value FOR column_name IN (tx_currency, booking_entity, scheme, transaction_type, fee_currency, fee_type,
                                          fee_detail, status, vertical))
GROUP BY ALL
