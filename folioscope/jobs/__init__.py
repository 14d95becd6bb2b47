"""Ready-to-run jobs, each a function of a session and the source of the input tables.

A job returns its result with decimals converted to doubles; the tables that it stores keep the exact decimals. Jobs
that store a table put it in `settings.warehouse`, and return it as read back from there.
"""
