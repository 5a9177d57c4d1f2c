"""Structured Streaming versions of the cleaning and report jobs.

Every job reads a feed as a stream with its declared text schema, keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` into a
table that commits one numbered increment or version per micro-batch.  A
micro-batch replayed after a restart finds its number already committed and
writes nothing, so a stop and restart neither loses nor duplicates rows.
The transformations are the batch jobs' own functions applied to the
streaming DataFrame.
"""
