"""Structured Streaming jobs that keep stored tables up to date as input files arrive.

The follow-up and alert jobs use event time and evict state older than their watermark. The other
jobs accept arbitrarily late data, so their state grows without bound. State is stored in RocksDB
unless the session configures another state store. Each job keeps its checkpoint and tables under
one root and resumes from that checkpoint on restart.
"""
