"""hushwire: chat moderation on Spark.

Three raw feeds (chat messages, "user blocks user" events and banned words)
are decoded strictly, malformed records are quarantined with a reason, and
each message is judged by the block edges and banned terms in force at its
sequence number: blocked messages are dropped and banned terms are masked
with ``***`` in the rest.  The same column logic serves batch jobs
(:mod:`hushwire.plans`) and Structured Streaming jobs
(:mod:`hushwire.streaming`).
"""

from hushwire.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
