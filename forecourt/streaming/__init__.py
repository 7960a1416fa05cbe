"""Structured Streaming versions of the incremental jobs.

Every stream writes through ``foreachBatch`` into the warehouse tables.  Each
micro-batch's write is a function of the batch and of what is already
stored, so replaying a batch after a failure stores nothing twice; the
stream's checkpoint lives below the session's checkpoint folder.
"""
