"""Incremental jobs: the stored contribution table, running totals, the candidates' funds, and a lasting name map."""
from ballotwise.streaming.refresh import recipient_totals, refresh, stored_table, stream_recipient_totals
from ballotwise.streaming.store import TransactionStore

__all__ = ["TransactionStore", "recipient_totals", "refresh", "stored_table", "stream_recipient_totals"]
