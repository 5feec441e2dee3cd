"""Live tables built on Structured Streaming. Each is eventually consistent with its batch counterpart.

No watermark is set, because laps and samples can arrive days late and none may be dropped.
"""
