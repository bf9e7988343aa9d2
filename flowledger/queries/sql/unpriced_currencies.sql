-- Currency codes without a rate series.
-- uses: raw_facts, core_exchange_rate
SELECT currency, count(*) FILTER (stream = 'deposit') AS deposit_rows,
       count(*) FILTER (stream = 'withdrawal') AS withdrawal_rows, count(*) FILTER (stream = 'fee') AS fee_rows
FROM raw_facts WHERE currency <> 'GBP' AND currency NOT IN (SELECT currency FROM core_exchange_rate) GROUP BY ALL
