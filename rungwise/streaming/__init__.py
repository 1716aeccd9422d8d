"""Tables updated incrementally from their feeds with Structured Streaming.

Late data is never dropped: files arrive weeks late and out of order, and a correction can affect any
row. Where key cardinality grows with the number of players, state is therefore kept in the stored table, which
costs nothing between batches, rather than in a state store that no watermark could bound. Batches are
idempotent, so a stream resumes from its checkpoint without data loss or duplicates.
"""
