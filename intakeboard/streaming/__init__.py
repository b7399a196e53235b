"""Structured Streaming jobs that incrementally update stored tables from file feeds.

A feed is a landing folder, `<feeds>/<table>`, that receives Parquet files. Each job processes all data that has arrived
since its last run, writes the result under its destination and returns it; schedule it as often as you need. Delivery
is at-least-once, so any row may be duplicated.

Rows may arrive arbitrarily late and must still be counted. No watermark could safely evict entries from Spark's state
store, so the jobs keep their state in stored tables instead, and each batch reads only the rows for the IDs it affects.
This also preserves adaptive query execution, which splits skewed partitions but is disabled in stateful queries.
"""
