"""Streaming jobs that update tables as trip files arrive, and restart without data loss or duplicates.

Trips may arrive months late or have timestamps from an unset clock, and none may be dropped, so no job uses a
watermark. Low-cardinality keys (zone and hour) use Spark's state store. When keys grow with time or trip volume,
the stored table serves as the state, and each micro-batch reads only the months or dates that it affects.
"""
