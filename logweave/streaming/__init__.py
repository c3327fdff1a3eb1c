"""Structured Streaming jobs that incrementally update stored tables as files arrive.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. State is kept in
stored tables instead of executor memory. Each micro-batch appends to those tables and reads only
the pages near its own keys.
"""
