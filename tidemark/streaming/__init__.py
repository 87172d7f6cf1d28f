"""Tables that are updated incrementally as quotes and files arrive.

Corrections can arrive years late and must not be dropped, so no watermark could expire the state.
State is therefore stored in Parquet tables rather than in the executors' state stores. Each
micro-batch upserts its own rows and recomputes only the affected tickers, days, months or hours.
Versions are numbered by batch, so reprocessing a batch after a restart is idempotent.
"""
