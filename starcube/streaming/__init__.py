"""Structured Streaming versions of the load and of two reports.

Deliveries land as parquet files in a folder (``deliveries``). Each
micro-batch is cleaned with the saved type codes and either loaded into the
warehouse (``load.load_stream``) or folded into a stateful aggregate
(``aggregates.running_volume_stream``, ``aggregates.quarter_volume_stream``).
``corrections`` passes on new lines and compares restated ones with the first.
Every query keeps a checkpoint and resumes from it after a stop; a
micro-batch that is replayed after a failure replaces its own output instead
of adding to it, so results are exactly once.
"""
