"""Live tables maintained by Structured Streaming.

Each job processes the data that has arrived since its last run, stops, and returns its table. Given a
trigger interval in ``every`` (such as ``"1 minute"``), it keeps running instead. Late data must be
included however many weeks late it is, so no job sets a watermark; run them with the RocksDB state
store, as ``build_session`` does.
"""
