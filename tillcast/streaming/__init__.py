"""Structured Streaming jobs. Each run processes the files that have arrived since the previous run, then stops.

Rerunning a job with the same ``output_dir``, manually or on a schedule, resumes from its checkpoint without losing
or duplicating rows. Bookings can arrive months late and must never be dropped, so a watermark cannot be used to
bound a state store. Running aggregates are instead kept in the output tables, and each micro-batch is merged in.
"""
