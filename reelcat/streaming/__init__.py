"""Structured Streaming jobs over the tagged crawl item stream.

``film_table`` keeps the keyed film table current as items arrive;
``comment_table`` appends every comment the items carry.  Both keep their
progress in a checkpoint folder, so a stopped job resumes where it left off
without losing or repeating items.
"""
