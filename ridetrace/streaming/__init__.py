"""Streaming jobs that incrementally update tables as files arrive.

Pings can arrive hours late and none may be dropped, so there is no watermark. State for GPS fixes,
stays and tracks lives in Spark's state store, where each micro-batch accesses only its own keys.
Joins and distinct counts can have hot keys, so they keep their history in date-partitioned journals.
"""
