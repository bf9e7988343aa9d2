"""Names of the tables written only by feed jobs."""

RAW_MESSAGE_TABLE = "raw.feed_message"
REJECTED_RATE_MESSAGE_TABLE = "core.rate_message_set_aside"
JOURNAL_TABLE = "data_mart.flow_journal"
LEDGER_TABLE = "audit.feed_ledger"
