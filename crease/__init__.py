"""crease: ball-by-ball cricket analytics on Spark.

The package turns a wide, one-row-per-delivery scorecard feed into a star schema
(calendar, competition, venue, team, player, official and match dimensions around a
delivery fact), derives batting, bowling and per-player match performance tables, and
runs reports, data-quality checks, incremental loads, live streams and small models
over the same feed.

Layout:
    functions  column expressions (hash keys, ISO dates, half-up rates, cricket rules)
    operators  reusable DataFrame operators (keyed dimensions, unpivots, calendar, ...)
    sources    the raw feed reader, staging, and the table store used by the loads
    plans      the table transformations, reports, checks, loads and models
    streaming  Structured Streaming jobs over the delivery feed
    jobs       one entry function per named job: (spark, source_dir) -> DataFrame
"""

__version__ = "0.1.0"
