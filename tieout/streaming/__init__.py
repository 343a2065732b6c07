"""Tables updated incrementally by Structured Streaming as journals and requests arrive.

No watermark is used: a journal may be booked weeks after its request, and late-arriving rows must not be dropped.
"""
